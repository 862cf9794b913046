"""Language of whole texts by a small bidirectional recurrent network over bytes.

One gated recurrent unit reads the bytes forwards, another backwards; together
they give every byte a probability for each language, and a text's probabilities
are the mean over its bytes. Texts are read in windows with a margin on both
sides, so that a very long text is as many short ones: thousands of windows
advance together, and every byte is labelled once.

The network is trained in numpy by backpropagation through time, on windows of a
bounded sample of labelled documents. Only its weights are sent to the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halftime.llm.tables import read_table
from halftime.llm.words import text_buffer

WINDOW = 128
MARGIN = 12
HIDDEN = 8
#: The symbol before the first and after the last byte of a text.
OUTSIDE = 256
WINDOWS_AT_ONCE = 4096
UNKNOWN = "und"

MAX_LANGUAGES = 100
SAMPLE_DOCUMENTS = 2000
SAMPLE_WINDOWS = 8
TRAINING_STEPS = 200


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place, by way of the hyperbolic tangent."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


@dataclass
class Direction:
    """A gated recurrent unit. Gates are reset, update and candidate."""

    symbols: np.ndarray  # (gate, symbol, unit): what each symbol adds, bias included
    state: np.ndarray  # (gate, unit, unit): what the state before adds
    inner: np.ndarray  # (unit,): bias of the state's part of the candidate

    @classmethod
    def draw(cls, hidden: int, rng: np.random.Generator) -> Direction:
        bound = 1 / np.sqrt(hidden)
        symbols, state = (rng.uniform(-bound, bound, (3, rows, hidden)).astype(np.float32) for rows in (OUTSIDE + 1, hidden))
        return cls(symbols, state, np.zeros(hidden, np.float32))

    def run(self, symbols: np.ndarray, kept: list | None = None) -> np.ndarray:
        """States after each of the symbols (place, window). What the gates held
        is appended to ``kept``."""
        state = np.zeros((symbols.shape[1], len(self.inner)), self.state.dtype)
        states = np.empty((*symbols.shape, len(self.inner)), self.state.dtype)
        for at, column in enumerate(symbols):
            reset = _sigmoid(np.take(self.symbols[0], column, axis=0) + state @ self.state[0])
            update = _sigmoid(np.take(self.symbols[1], column, axis=0) + state @ self.state[1])
            inner = state @ self.state[2] + self.inner
            candidate = np.tanh(np.take(self.symbols[2], column, axis=0) + reset * inner)
            if kept is not None:
                kept.append((state, reset, update, candidate, inner))
            states[at] = state = candidate + update * (state - candidate)
        return states

    def gradients(self, symbols: np.ndarray, kept: list, slopes: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time: the loss's slope by each array, from its
        slopes by the states."""
        by_symbol = np.empty((3, *slopes.shape), slopes.dtype)
        by_state, by_inner = np.zeros_like(self.state), np.zeros_like(self.inner)
        back = np.zeros_like(slopes[0])
        for at in reversed(range(len(symbols))):
            before, reset, update, candidate, inner = kept[at]
            back = back + slopes[at]
            by_candidate = back * (1 - update) * (1 - candidate**2)
            by_reset = by_candidate * inner * reset * (1 - reset)
            by_update = back * (before - candidate) * update * (1 - update)
            by_symbol[:, at] = by_reset, by_update, by_candidate
            back = back * update
            through = (by_reset, by_update, by_candidate * reset)
            for gate, slope in enumerate(through):
                by_state[gate] += before.T @ slope
                back += slope @ self.state[gate].T
            by_inner += through[2].sum(axis=0)
        flat = symbols.ravel()
        totals = [[np.bincount(flat, unit, OUTSIDE + 1) for unit in gate.reshape(len(flat), -1).T] for gate in by_symbol]
        return [np.array(totals, slopes.dtype).transpose(0, 2, 1), by_state, by_inner]


@dataclass
class LanguageModel:
    languages: list[str]
    forwards: Direction
    backwards: Direction
    output: np.ndarray  # (2 * unit + 1, language); the last row is the bias

    @classmethod
    def draw(cls, languages: list[str], rng: np.random.Generator, hidden: int = HIDDEN) -> LanguageModel:
        return cls(languages, Direction.draw(hidden, rng), Direction.draw(hidden, rng), np.zeros((2 * hidden + 1, len(languages)), np.float32))

    def arrays(self) -> list[np.ndarray]:
        return [a for d in (self.forwards, self.backwards) for a in (d.symbols, d.state, d.inner)] + [self.output]

    def read(self, windows: np.ndarray, kept: tuple[list | None, list | None] = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        """(states of both directions, probabilities) for the bytes between the
        margins: (place, window, unit or language)."""
        ahead = self.forwards.run(windows[:-MARGIN], kept[0])[MARGIN:]
        behind = self.backwards.run(windows[: MARGIN - 1 : -1], kept[1])[MARGIN:][::-1]
        states = np.concatenate([ahead, behind], axis=2)
        scores = states @ self.output[:-1] + self.output[-1]
        np.exp(scores - scores.max(axis=2, keepdims=True), out=scores)
        scores /= scores.sum(axis=2, keepdims=True)
        return states, scores

    def loss_gradients(self, windows: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over the first ``sizes`` bytes of each window, and its
        slope by each of ``arrays``."""
        kept: tuple[list, list] = ([], [])
        states, slopes = self.read(windows, kept)
        rows, used = np.arange(len(labels)), np.arange(len(slopes))[:, None] < sizes
        loss = -np.log(np.maximum(slopes[:, rows, labels], 1e-30))[used].mean()
        slopes[:, rows, labels] -= 1
        slopes *= (used / used.sum())[:, :, None].astype(slopes.dtype)
        by_state = slopes @ self.output[:-1].T
        outside, hidden = np.zeros_like(by_state[:MARGIN]), len(self.forwards.inner)
        ahead = self.forwards.gradients(windows[:-MARGIN], kept[0], np.concatenate([outside, by_state])[:, :, :hidden])
        behind = self.backwards.gradients(windows[: MARGIN - 1 : -1], kept[1], np.concatenate([outside, by_state[::-1]])[:, :, hidden:])
        by_output = np.concatenate([np.tensordot(states, slopes, ((0, 1), (0, 1))), slopes.sum(axis=(0, 1))[None]])
        return float(loss), [*ahead, *behind, by_output]

    def text_probabilities(self, texts: pa.Array) -> np.ndarray:
        """A row for each text: the mean over its bytes. Empty texts get zeros."""
        data, offsets = text_buffer(texts)
        text, start, sizes = text_windows(offsets)
        found = np.zeros((len(texts), len(self.languages)))
        for low in range(0, len(text), WINDOWS_AT_ONCE):
            part = slice(low, low + WINDOWS_AT_ONCE)
            probabilities = self.read(window_symbols(data, offsets, text[part], start[part]))[1]
            probabilities *= (np.arange(WINDOW)[:, None] < sizes[part])[:, :, None]
            np.add.at(found, text[part], probabilities.sum(axis=0))
        return found / np.maximum(np.diff(offsets), 1)[:, None]


def text_windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first byte, bytes) of the windows that cover all texts."""
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW)
    text = np.repeat(np.arange(len(lengths)), counts)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    return text, start, np.minimum(lengths[text] - start, WINDOW)


def window_symbols(data: np.ndarray, offsets: np.ndarray, text: np.ndarray, start: np.ndarray) -> np.ndarray:
    """(place, window) bytes of each window and its margins."""
    place = start + np.arange(-MARGIN, WINDOW + MARGIN)[:, None]
    inside = (place >= 0) & (place < np.diff(offsets)[text])
    symbols = np.full(place.shape, OUTSIDE)
    symbols[inside] = data[(offsets[text] + place)[inside]]
    return symbols


def train(windows: np.ndarray, sizes: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = TRAINING_STEPS, batch: int = 128, rate: float = 0.02, seed: int = 1) -> LanguageModel:
    """Adam on the cross-entropy of every byte, with a falling rate."""
    rng = np.random.default_rng(seed)
    model = LanguageModel.draw(languages, rng)
    moments = [(np.zeros_like(a), np.zeros_like(a)) for a in model.arrays()]
    for step in range(1, steps + 1):
        chosen = rng.integers(0, windows.shape[1], batch)
        _, slopes = model.loss_gradients(windows[:, chosen], sizes[chosen], labels[chosen])
        now = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for array, slope, (first, second) in zip(model.arrays(), slopes, moments):
            first += 0.1 * (slope - first)
            second += 0.001 * (slope**2 - second)
            array -= (now * first / (np.sqrt(second) + 1e-8)).astype(array.dtype)
    return model


def _readable(text: str = "text") -> F.Column:
    """The text in lower case, or null where it holds no letter."""
    value = F.col(text).cast("string")
    return F.when(value.rlike(r"\p{L}"), F.lower(value))


def fit_languages(documents: DataFrame, max_languages: int = MAX_LANGUAGES, sample_documents: int = SAMPLE_DOCUMENTS, sample_windows: int = SAMPLE_WINDOWS, steps: int = TRAINING_STEPS) -> LanguageModel | None:
    """A model of the ``max_languages`` most frequent values of ``lang``.

    It is trained on about ``sample_documents`` documents with a letter, equally
    many of each language where there are enough, and ``sample_windows`` windows
    of each, drawn by hashes. None if no text has a language.
    """
    labelled = documents.select(_readable().alias("text"), F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    if not counts:
        return None
    languages = sorted(row.lang for row in counts)
    shares = {row.lang: min(1.0, sample_documents / len(counts) / row["count"]) for row in counts}
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))

    def cut(batches):
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            text, start, sizes = text_windows(offsets)
            order = np.random.default_rng(len(data)).permutation(len(text))
            order = order[np.argsort(text[order], kind="stable")]
            rank = np.arange(len(text)) - np.searchsorted(text[order], text[order])
            chosen = order[rank < sample_windows]
            symbols = window_symbols(data, offsets, text[chosen], start[chosen]).T.astype(np.int16)
            yield pa.RecordBatch.from_pydict({"lang": batch.column("lang").take(pa.array(text[chosen])), "size": pa.array(sizes[chosen], pa.int32()), "symbols": pa.array([s.tobytes() for s in symbols], pa.binary())})

    rows = drawn.mapInArrow(cut, "lang string, size int, symbols binary").collect()
    rows.sort(key=lambda r: (r.lang, bytes(r.symbols)))
    windows = np.stack([np.frombuffer(r.symbols, np.int16) for r in rows], axis=1).astype(np.int64)
    return train(windows, np.array([r["size"] for r in rows]), np.array([languages.index(r.lang) for r in rows]), languages, steps)


def label_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """All columns of ``documents``, the most probable language and its probability.

    Null texts and texts without a letter, or any text without a model, get
    ``und`` and 0. Columns named language and language_score are replaced.
    """

    @F.pandas_udf("language string, score double")
    def label(texts: pd.Series) -> pd.DataFrame:
        found = model.text_probabilities(pa.array(texts, pa.large_string(), from_pandas=True))
        return pd.DataFrame({"language": [model.languages[i] for i in found.argmax(axis=1)], "score": found.max(axis=1)})

    if model is None:
        return documents.withColumns({"language": F.lit(UNKNOWN), "language_score": F.lit(0.0)})
    found = documents.withColumn("language_score", label(_readable()))
    known = F.col("text").cast("string").rlike(r"\p{L}")
    found = found.withColumn("language", F.when(known, F.col("language_score.language")).otherwise(UNKNOWN))
    return found.withColumn("language_score", F.when(known, F.least(F.col("language_score.score"), F.lit(1.0))).otherwise(0.0))


def held_out(column: str = "doc_id") -> F.Column:
    """A fixed quarter of all ids, never used to learn."""
    return F.crc32(F.col(column).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned without the held-out quarter."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_languages(documents.where(~held_out()))
    found = label_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_score").alias("score"))

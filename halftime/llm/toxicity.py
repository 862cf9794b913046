"""Toxicity scores from a learned lexicon that also catches misspellings.

Terms are learned from labelled documents: whole words and word beginnings that
occur much more often in toxic ones. The whole words behind all terms are kept
in a trie, and a text word is looked up by running a Levenshtein automaton over
that trie, so every such word within one edit is found in one walk. A misspelt
word counts for the terms of the word it stands for. Each hit gets a context score from
the words around it: inside quotation marks or after a reporting verb it counts
as a quotation. A logistic regression on the hits weighs terms, misspellings
and quotations and gives the score.

Only the model is fitted on a sample, of at most ``max_labelled`` labelled
documents in hash order; every document is scored in full.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halftime.llm.tables import read_table, store

MAX_LABELLED = 20_000
MAX_TERMS = 200
STEM_LENGTHS = (3, 4, 5, 6, 7)
#: Shorter terms have too many neighbours to be matched with an edit.
FUZZY_LENGTH = 5
CONTEXT_WORDS = 8
#: Words whose hits a task remembers; most words of a corpus are met once.
CACHE_WORDS = 1 << 17
MOST_STATES = 1 << 16
#: Its text, and the whole words behind it.
Term = tuple[str, tuple[str, ...]]
_LETTERS = re.compile(r"[^\W_]+")
#: Marks around a word, the most frequent ones.
_MARKS = ".,;:!?()*#%&$|\"'-"
_OPENING, _CLOSING = "\"'“„«‘", "\"'”“»’"
_REPORTING = frozenset("said says wrote writes called calls quoted quotes sagte schrieb dit écrit dijo escribió".split())


class State(dict):
    """Positions of the product automaton that a word's beginning can reach; maps
    each letter seen next to the state it leads to."""

    def __init__(self, trie: TermTrie, positions: frozenset):
        super().__init__()
        self.trie, self.positions = trie, positions

    def __missing__(self, letter: str) -> State:
        self[letter] = found = self.trie.state(self.trie.move(self.positions, letter))
        return found

    @cached_property
    def terms(self) -> dict[int, int]:
        """Terms within one edit of a word that ends here: number to edits."""
        trie, found = self.trie, {}
        for node, edits in self.positions:
            ends = [(node, edits)] + ([(c, 1) for c in trie.children[node].values()] if not edits else [])
            for end, cost in ends:
                if trie.term[end] is not None and (not cost or trie.depth[end] >= FUZZY_LENGTH):
                    found[trie.term[end]] = min(cost, found.get(trie.term[end], 1))
        return found


class TermTrie:
    """Whole terms in a trie, walked by a Levenshtein automaton of one edit.

    A position of the product automaton is a trie node and the edits used. States
    are built when a word first needs them, so looking up a word costs one
    dictionary access a letter until no term is left in reach.
    """

    def __init__(self, terms: dict[str, int]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[int | None] = [None]
        self.depth: list[int] = [0]
        for text, number in terms.items():
            node = 0
            for letter in text:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                    self.depth.append(self.depth[node] + 1)
                node = self.children[node][letter]
            self.term[node] = number
        self.forget()

    def forget(self) -> None:
        """Drop all states but the first."""
        self.states: dict[frozenset, State] = {}
        self.dead = self.state(frozenset())
        self.start = self.state(frozenset({(0, 0)}))

    def state(self, positions: frozenset) -> State:
        if positions not in self.states:
            self.states[positions] = State(self, positions)
        return self.states[positions]

    def move(self, positions: frozenset, letter: str) -> frozenset:
        reached = set()
        for node, edits in positions:
            children = self.children[node]
            if letter in children:
                reached.add((children[letter], edits))
            if not edits and node:  # a term's first letter is never edited
                reached.add((node, 1))  # an extra letter in the word
                for child in children.values():
                    reached.add((child, 1))  # another letter in its place
                    if letter in self.children[child]:
                        reached.add((self.children[child][letter], 1))  # a letter left out
        return frozenset(reached)

    def find(self, word: str) -> dict[int, int]:
        """Terms within one edit of the word: number to edits."""
        state, dead = self.start, self.dead
        for letter in word:
            state = state[letter]
            if state is dead:
                return {}
        if len(self.states) > MOST_STATES:
            self.forget()
        return state.terms


class Lexicon(dict):
    """Text word to its least edits and the terms it counts for; empty for most words.

    A term is a whole word or, with a star, a word beginning; it comes with the
    whole words behind it.
    """

    def __init__(self, terms: list[Term]):
        super().__init__()
        self.behind: dict[str, list[int]] = {}
        for number, (_, words) in enumerate(terms):
            for word in words:
                self.behind.setdefault(word, []).append(number)
        self.numbers = list(self.behind.values())
        self.trie = TermTrie({word: i for i, word in enumerate(self.behind)})
        self.stems: dict[str, list[tuple[str, int]]] = {}  # by their first letters
        for stem, number in sorted(((t[:-1], i) for i, (t, _) in enumerate(terms) if t.endswith("*")), key=lambda s: len(s[0])):
            self.stems.setdefault(stem[: STEM_LENGTHS[0]], []).append((stem, number))

    def __missing__(self, word: str) -> tuple:
        if len(self) >= CACHE_WORDS:
            self.clear()
        hits: dict[int, int] = {}
        core = word.strip(_MARKS)
        if core.isalnum():
            texts = [core]
        else:
            parts = list(_LETTERS.finditer(word))
            texts = [p.group() for p in parts]
            if len(parts) > 1:  # a symbol inside may stand for a letter
                texts.append(word[parts[0].start() : parts[-1].end()])
        for part in texts:
            for found_word, edits in self.trie.find(part).items():
                for term in self.numbers[found_word]:
                    if not edits or term not in hits:
                        hits[term] = edits
            for stem, term in self.stems.get(part[: STEM_LENGTHS[0]], ()):
                if part.startswith(stem):
                    hits[term] = 0
        self[word] = found = (min(hits.values()), tuple(hits)) if hits else ()
        return found


def quotation(words: list[str], at: int) -> bool:
    """Whether the word stands inside quotation marks or after a reporting verb."""
    before, after = words[max(0, at - CONTEXT_WORDS) : at + 1], words[at : at + CONTEXT_WORDS + 1]
    opened = max((i for i, w in enumerate(before) if w[0] in _OPENING), default=-1)
    closed = max((i for i, w in enumerate(before[:-1]) if w[-1] in _CLOSING), default=-1)
    if opened >= 0 and opened >= closed and any(w.rstrip(".,;:!?")[-1:] in _CLOSING and w.rstrip(".,;:!?") for w in after):
        return True
    return any(w.strip(",:;") in _REPORTING for w in before[-4:-1])


def quotations(words: list[str]) -> set[int]:
    """Places of all quoted words. Only those shortly after a mark or a reporting
    verb are looked at."""
    marks = {w for w in set(words) if w[0] in _OPENING or w.strip(",:;") in _REPORTING}
    near: set[int] = set()
    for at in [i for i, word in enumerate(words) if word in marks] if marks else []:
        near.update(range(at, min(at + CONTEXT_WORDS + 1, len(words))))
    return {at for at in near if quotation(words, at)}


def text_features(lexicon: Lexicon, text: str | None, terms: int) -> dict[int, float]:
    """Sparse features: term met, met again, then misspellings, quotations, share of hits."""
    words = (text or "").lower().split()
    met: dict[int, int] = {}
    misspelt = quoted = 0
    known = {word: hits for word in set(words) if (hits := lexicon[word])}
    if known:
        inside = quotations(words)
        quoted = sum(words[at] in known for at in inside)
        counts = Counter([w for i, w in enumerate(words) if i not in inside] if inside else words)
        for word, times in counts.items():
            if word in known:
                edits, hits = known[word]
                misspelt += times * edits
                for term in hits:
                    met[term] = met.get(term, 0) + times
    features = {t: 1.0 for t in met} | {terms + t: 1.0 for t, n in met.items() if n > 1}
    total = sum(met.values())
    extra = (min(misspelt, 3), min(quoted, 3), np.log1p(total), np.log1p(1000 * total / (len(words) + 20)))
    return features | {2 * terms + i: float(x) for i, x in enumerate(extra) if x}


def _count_terms(batches):
    """Documents of each class that hold each word and word beginning."""
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = set(_LETTERS.findall((text or "").lower()))
            stems = {w[:n] + "*" for w in words for n in STEM_LENGTHS if len(w) >= n}
            counts[int(toxic)].update(words | stems)
    for toxic, found in counts.items():
        terms, documents = list(found), list(found.values())
        for low in range(0, len(terms), 10_000):
            part = slice(low, low + 10_000)
            yield pd.DataFrame({"term": pd.Series(terms[part], dtype=object), "toxic": toxic, "documents": documents[part]})


def learn_terms(sample: DataFrame, max_terms: int = MAX_TERMS) -> list[Term]:
    """Terms that mark toxic documents, the most telling first, each with the
    whole words behind it that mark them too."""
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return []
    counts = sample.select("text", "toxic").mapInPandas(_count_terms, "term string, toxic int, documents long")
    counts = counts.groupBy("term").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("documents")).otherwise(0)).alias("a"),
        F.sum(F.when(F.col("toxic") == 0, F.col("documents")).otherwise(0)).alias("b"),
    )
    a, b = F.col("a") + 0.5, F.col("b") + 0.5
    lift = F.log(a / (toxic + 1)) - F.log(b / (clean + 1)) - 1.5 * F.sqrt(1 / a + 1 / b)
    telling = store(counts.withColumn("worth", lift * a).where("worth > 0"))
    ranked = telling.where("a >= 3").orderBy(F.col("worth").desc(), F.length("term").desc(), "term").limit(20 * max_terms).collect()
    chosen: list[tuple[str, int]] = []
    for row in ranked:
        text = row.term.rstrip("*")
        # A word and its beginnings found in the same documents say the same thing once.
        if not any((text.startswith(t) or t.startswith(text)) and row.a <= 1.1 * n for t, n in ((t.rstrip("*"), n) for t, n in chosen)):
            chosen.append((row.term, row.a))
        if len(chosen) == max_terms:
            break
    behind: dict[str, list[str]] = {term: [] for term, _ in chosen}
    beginnings = [F.concat(F.substring("term", 1, n), F.lit("*")) for n in STEM_LENGTHS]
    words = telling.where(~F.col("term").endswith("*")).select("term", F.explode(F.array_distinct(F.array("term", *beginnings))).alias("mark"))
    for row in words.where(F.col("mark").isin(list(behind))).orderBy("term").collect():
        behind[row.mark].append(row.term)
    return [(term, tuple(found)) for term, found in behind.items()]


def fit_logistic(features: list[dict[int, float]], labels: np.ndarray, width: int, penalty: float = 1.0) -> np.ndarray:
    """Weights by Newton's method; the last one is the intercept."""
    x = np.zeros((len(features), width + 1), np.float32)
    x[:, -1] = 1
    for row, found in enumerate(features):
        x[row, list(found)] = list(found.values())
    ridge = np.full(width + 1, penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(width + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + ridge * weights
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge), slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fit_model(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> tuple[list[Term], np.ndarray]:
    """(terms, weights) from at most ``max_labelled`` labelled documents.

    Without documents of both labels nothing tells them apart: there are no terms,
    and the weights give every text a score near 0.
    """
    labels = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
    chosen = store(labels.dropDuplicates(["labelled"]).orderBy(F.xxhash64("labelled"), "labelled").limit(max_labelled))
    sample = store(documents.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled")).select("doc_id", "text", "toxic"))
    terms = learn_terms(sample)
    width = 2 * len(terms) + 4
    if not terms and sample.select("toxic").distinct().count() < 2:
        return terms, np.append(np.zeros(width), -30.0)

    def extract(batches):
        lexicon = Lexicon(terms)
        for batch in batches:
            found = [text_features(lexicon, text, len(terms)) for text in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "at": [list(f) for f in found], "value": [list(f.values()) for f in found]})

    rows = sample.mapInPandas(extract, "toxic int, at array<int>, value array<double>").collect()
    features = [dict(zip(r["at"], r["value"])) for r in rows]
    return terms, fit_logistic(features, np.array([r.toxic for r in rows], float), width)


def score_texts(documents: DataFrame, terms: list[Term], weights: np.ndarray) -> DataFrame:
    """All columns of ``documents`` and toxicity, from 0 to 1.

    Null and empty texts get the score of a text without any hit. A column
    named toxicity is replaced.
    """

    intercept, slopes = float(weights[-1]), weights.tolist()

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(terms)  # goes with the task: workers live on and run other stages
        for texts in batches:
            found = (text_features(lexicon, text.as_py(), len(terms)) for text in texts)
            sums = [intercept + sum(slopes[i] * x for i, x in features.items()) for features in found]
            yield pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))), pa.float64())
        pa.default_memory_pool().release_unused()

    return documents.withColumn("toxicity", score(F.col("text").cast("string")))


def held_out(column: str = "doc_id"):
    """A fixed fifth of all ids, never used to learn."""
    return F.crc32(F.col(column).cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned without the held-out fifth."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    scored = score_texts(documents, *fit_model(documents, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))

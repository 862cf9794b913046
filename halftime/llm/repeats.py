"""Remove passages that an earlier document already holds.

In the manner of relative Lempel-Ziv parsing every document is factored
against all documents with smaller ids: a factor is a maximal stretch of words
that the reference holds too, and factors of at least ``window`` words are
duplicate spans. The reference is indexed in blocks that are spread over the
cluster instead of one suffix array:

* each window of words is filed under its anchor, the five-word run in it with
  the smallest hash, so equal windows meet in one block whatever surrounds
  them. Neighbouring windows mostly share their anchor and travel as one row;
* a block finds, for each window, the smallest document that holds it;
* windows of one document that were found are joined into factors over the
  block borders, since a window across a border is filed as well.

Windows are compared by a 64-bit hash of the anchor and 48 bits of the window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halftime.llm.groups import limited_batches
from halftime.llm.tables import read_table, store
from halftime.llm.words import mix, run_hashes, split_words

ANCHOR_WORDS = 5
PRINT_BYTES = 6
#: Windows in one row: their findings fit one integer.
ROW_WINDOWS = 32


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` values in a row."""
    least, have = values, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[: len(least) - step], least[step:])
        have += step
    return least


def anchored_windows(texts: pa.Array, window: int):
    """(text, first window, anchor, prints) of each run of windows with one anchor."""
    words = split_words(texts)
    first, hashes = words.first, words.hashes
    windows = run_hashes(hashes, window)
    anchor_words = min(ANCHOR_WORDS, window)
    anchors = _sliding_least(run_hashes(hashes, anchor_words), window - anchor_words + 1)[: len(windows)]
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(windows)]
    inside = np.arange(len(windows)) + window <= first[1:][owner]
    at, owner, anchors, windows = np.flatnonzero(inside), owner[inside], anchors[inside], windows[inside]
    if not len(at):
        return at, at, anchors, pa.array([], pa.binary())
    new = np.ones(len(at), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
    place = np.arange(len(at))
    new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % ROW_WINDOWS == 0
    starts = np.flatnonzero(new)
    prints = np.ascontiguousarray(windows.view(np.uint8).reshape(-1, 8)[:, :PRINT_BYTES])
    offsets = (np.append(starts, len(at)) * PRINT_BYTES).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(prints)])
    return owner[starts], at[starts] - first[owner[starts]], anchors[starts], packed


def _file_windows(window: int):
    def file(batches):
        for batch in limited_batches(batches, 2):
            owner, at, anchors, prints = anchored_windows(batch.column(2), window)
            take = pa.array(owner, pa.int64())
            yield pa.RecordBatch.from_pydict(
                {"anchor": pa.array(anchors.view(np.int64)), "doc_id": batch.column(0).take(take), "tag": batch.column(1).take(take), "at": pa.array(at, pa.int32()), "prints": prints}
            )

    return file


def _find_earlier(batches):
    """Rows in order of anchor and document: flag windows that a smaller one holds."""
    kept_keys, kept_docs, kept_anchor = np.zeros(0, np.uint64), np.zeros(0, np.int64), None
    for batch in batches:
        anchor, doc = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if not len(anchor):
            continue
        if anchor[0] != kept_anchor:
            kept_keys, kept_docs = kept_keys[:0], kept_docs[:0]
        same = anchor[1:] == anchor[:-1]
        shared = np.zeros(len(anchor), bool)
        shared[1:] |= same
        shared[:-1] |= same
        # The next batch may go on with the last anchor, this one with that of the batch before.
        shared |= (anchor == anchor[-1]) | (anchor == kept_anchor)
        rows = np.flatnonzero(shared)
        prints = batch.column(4).take(pa.array(rows))
        offsets = np.frombuffer(prints.buffers()[1], np.int32)[prints.offset : prints.offset + len(prints) + 1]
        counts = np.diff(offsets) // PRINT_BYTES
        raw = np.frombuffer(prints.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].reshape(-1, PRINT_BYTES)
        wide = np.zeros((len(raw), 8), np.uint8)
        wide[:, :PRINT_BYTES] = raw
        row = np.repeat(rows, counts)
        keys = mix(mix(anchor[row].view(np.uint64)) ^ wide.view(np.uint64)[:, 0])
        all_keys, all_docs = np.concatenate([kept_keys, keys]), np.concatenate([kept_docs, doc[row]])
        _, first, inverse = np.unique(all_keys, return_index=True, return_inverse=True)
        found = (all_docs > all_docs[first][inverse])[len(kept_keys) :]
        last = np.concatenate([np.full(len(kept_keys), kept_anchor == anchor[-1]), anchor[row] == anchor[-1]])
        keep = first[last[first]]
        kept_keys, kept_docs, kept_anchor = all_keys[keep], all_docs[keep], anchor[-1]
        starts = np.cumsum(counts) - counts
        bits = np.add.reduceat(found.astype(np.int64) << (np.arange(len(found)) - np.repeat(starts, counts)), starts)
        hit = np.flatnonzero(bits)
        take = pa.array(rows[hit])
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column(1).take(take), "tag": batch.column(2).take(take), "at": batch.column(3).take(take), "bits": pa.array(bits[hit])})


def covered_words(count: int, starts: np.ndarray, window: int) -> np.ndarray:
    """Words covered by windows that start at ``starts``."""
    change = np.zeros(count + window + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return np.cumsum(change)[:count] > 0


def _cut(window: int, names: list[str]):
    def cut(batches):
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("_spans")):
                words = (text.as_py() or "").encode().split()
                gone = 0
                if spans.is_valid:
                    found = spans.values.flatten()
                    at, bits = found[0].to_numpy(), found[1].to_numpy()
                    starts = (at[:, None] + np.arange(ROW_WINDOWS))[(bits[:, None] >> np.arange(ROW_WINDOWS)) & 1 == 1]
                    covered = covered_words(len(words), starts, window)
                    gone = int(covered.sum())
                    counts.append(len(words))
                    words = [word for word, drop in zip(words, covered) if not drop]
                else:
                    counts.append(len(words))
                texts.append(b" ".join(words).decode())
                removed.append(gone)
            columns = {name: batch.column(name) for name in names}
            yield pa.RecordBatch.from_pydict(columns | {"kept_text": pa.array(texts, pa.string()), "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    return cut


def cut_repeats(documents: DataFrame, window: int = 13) -> DataFrame:
    """All columns of ``documents`` with kept_text, n_words and n_removed.

    A word goes if a window of ``window`` words that covers it also occurs in a
    document with a smaller doc_id; kept_text holds the other words, joined by
    one space. A null or blank text has no words and an empty kept_text. Rows
    with one doc_id never repeat each other; a row without one keeps all words
    and takes none from others. Columns of the input that are
    named like the results are replaced. An empty table gives an empty result.
    """
    own = ("kept_text", "n_words", "n_removed", "_tag", "_spans")
    documents = documents.drop(*own).withColumn("doc_id", F.col("doc_id").cast("long"))
    # Tells rows with one doc_id and different texts apart.
    tag = F.hash("text")
    filed = documents.where("text is not null and doc_id is not null").select("doc_id", tag.alias("tag"), "text")
    filed = filed.mapInArrow(_file_windows(window), "anchor long, doc_id long, tag int, at int, prints binary")
    filed = filed.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    found = store(filed.mapInArrow(_find_earlier, "doc_id long, tag int, at int, bits long"))
    spans = found.groupBy(F.col("doc_id").alias("_doc"), F.col("tag").alias("_found_tag")).agg(F.collect_list(F.struct("at", "bits")).alias("_spans"))
    joined = documents.withColumn("_tag", tag).join(spans, (F.col("doc_id") == F.col("_doc")) & (F.col("_tag") == F.col("_found_tag")), "left")
    names = documents.columns
    schema = documents.schema.add("kept_text", "string").add("n_words", "long").add("n_removed", "long")
    return joined.select(*[documents[n] for n in names], "_spans").mapInArrow(_cut(window, names), schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words from earlier ones."""
    cut = cut_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

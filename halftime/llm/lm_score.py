"""Stupid-backoff language-model scores from the corpus's own n-gram counts.

The n-grams of all documents are exploded, sent to the partition of the count
table that their hash names, joined with their counts there, and summed per
document. What travels is not one row per n-gram: documents are scored in
blocks of a few megabytes of text, a block asks each partition once for the
distinct n-grams it needs, and questions and answers are arrays in the same
order. Blocks are compressed and stored once, so a text is neither shuffled
before its n-grams are counted nor placed by its id: repeated and missing ids do
no harm, and a long text fills a block of its own.

A document is scored with the counts of all others (its own are taken off), so
a text that resembles no other gets a low score instead of quoting itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halftime.llm.groups import limited_batches
from halftime.llm.tables import read_table
from halftime.llm.words import mix, run_hashes, split_words

BLOCK_BYTES = 8 << 20
#: Text whose n-grams one partition of the count table holds.
PARTITION_BYTES = 24 << 20


def block_grams(texts: pa.Array, order: int, partitions: int):
    """Distinct n-grams of a block, sorted by partition, and where they occur.

    Returns the grams' hashes, counts and partitions, and for each length n the
    gram that ends at each word, or -1 near the beginning of a text. Gram 0 is
    the empty one, which occurs before every word.
    """
    words = split_words(texts, lower=True)
    total = len(words.starts)
    place = np.arange(total) - np.repeat(words.first[:-1], np.diff(words.first))
    hashes, where = [np.zeros(1, np.uint64)], []
    for n in range(1, order + 1):
        ends = np.flatnonzero(place >= n - 1)
        runs = mix(run_hashes(words.hashes, n) ^ np.uint64(n))
        hashes.append(runs[ends - n + 1] if len(ends) else runs[:0])
        where.append(ends)
    grams, inverse, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    counts[inverse[0]] = total
    partition = (grams % np.uint64(partitions)).astype(np.int64)
    ranked = np.argsort(partition, kind="stable")
    new_place = np.empty(len(ranked), np.int64)
    new_place[ranked] = np.arange(len(ranked))
    inverse = new_place[inverse]
    ending, at = [np.full(total, inverse[0])], 1
    for ends in where:
        gram = np.full(total, -1)
        gram[ends] = inverse[at : at + len(ends)]
        at += len(ends)
        ending.append(gram)
    return grams[ranked], counts[ranked], partition[ranked], ending, words.first


def pack_numbers(values: np.ndarray) -> bytes:
    """Compressed with equal bytes of all values side by side: the upper ones
    are mostly zero."""
    planes = values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack_numbers(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, decompressed_size=8 * count, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.uint64).ravel()


def _pack(block_bytes: int):
    """Blocks of (doc_id, text), each compressed into one value."""

    def pack(batches):
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(limited_batches(batches, 1, block_bytes)):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(batch)
            yield pa.RecordBatch.from_pydict({"block": pa.array([(task << 32) + number], pa.int64()), "packed": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    return pack


def unpack_texts(packed: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed.as_buffer()).read_next_batch()


def _ask(order: int, partitions: int):
    def ask(number: int, texts: pa.Array) -> pa.RecordBatch:
        grams, counts, partition, _, _ = block_grams(texts, order, partitions)
        asked = np.unique(partition)
        edges = np.append(np.searchsorted(partition, asked), len(partition))
        spans = [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]
        # Hashes ascend within a partition and need not repeat what it tells: small steps are left.
        steps = [np.diff(grams[s] // np.uint64(partitions), prepend=np.uint64(0)) for s in spans]
        return pa.RecordBatch.from_pydict(
            {
                "partition": pa.array(asked, pa.int32()), "block": pa.array([number] * len(asked), pa.int64()),
                "size": pa.array(np.diff(edges), pa.int64()),
                "steps": pa.array([pack_numbers(s) for s in steps], pa.binary()), "counts": pa.array([pack_numbers(counts[s]) for s in spans], pa.binary()),
            }
        )

    def ask_all(batches):
        for batch in batches:
            for number, packed in zip(batch.column(0), batch.column(1)):
                yield ask(number.as_py(), unpack_texts(packed).column(1))
        pa.default_memory_pool().release_unused()

    return ask_all


def _answer(questions: pa.Table) -> pa.Table:
    """Add up each n-gram's counts over all blocks and tell every block what the
    others hold, mostly nothing."""
    sizes = questions["size"].to_pylist()
    grams = [np.cumsum(unpack_numbers(g.as_py(), n), dtype=np.uint64) for g, n in zip(questions["steps"], sizes)]
    counts = np.concatenate([unpack_numbers(c.as_py(), n) for c, n in zip(questions["counts"], sizes)]).astype(np.int64)
    _, inverse = np.unique(np.concatenate(grams), return_inverse=True)
    elsewhere = np.bincount(inverse, weights=counts).astype(np.int64)[inverse] - counts if len(inverse) else counts
    edges = np.cumsum([0, *sizes])
    parts = [pack_numbers(elsewhere[a:b]) for a, b in zip(edges[:-1], edges[1:])]
    return pa.table({"partition": questions["partition"], "block": questions["block"], "size": questions["size"], "elsewhere": pa.array(parts, pa.binary())})


def backoff_logs(totals: np.ndarray, ending: list[np.ndarray], first: np.ndarray, backoff: float) -> np.ndarray:
    """Natural log of the score of every word of a block."""
    words = len(ending[0])
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))

    def others(gram: np.ndarray) -> np.ndarray:
        """Occurrences of each word's n-gram in other documents."""
        own, inverse, counts = np.unique(owner * (len(totals) + 1) + gram + 1, return_inverse=True, return_counts=True)
        return totals[gram] - counts[inverse]

    score = np.zeros(words)
    open_words = np.arange(words)
    factor = np.ones(words)
    # What each word's n-gram, for all n, occurs elsewhere; -1 where a text is too short.
    found = [np.where(gram >= 0, others(gram), -1) for gram in ending]
    for n in range(len(ending) - 1, 0, -1):
        long_enough = found[n][open_words] >= 0
        seen = found[n][open_words] > 0
        at = open_words[seen]
        context = found[n - 1][at - 1] if n > 1 else found[0][at]
        score[at] = factor[at] * found[n][at] / context
        factor[open_words[long_enough & ~seen]] *= backoff
        open_words = open_words[~seen]
    score[open_words] = factor[open_words] / (found[0][open_words] + 1)
    return np.log(score)


def _score(order: int, partitions: int, backoff: float):
    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        documents = unpack_texts(block["packed"][0])
        _, counts, _, ending, first = block_grams(documents.column(1), order, partitions)
        answers = answers.sort_by("partition")
        elsewhere = [unpack_numbers(e.as_py(), n.as_py()) for e, n in zip(answers["elsewhere"], answers["size"])]
        totals = counts + np.concatenate(elsewhere).astype(np.int64)
        sums = np.concatenate([[0], np.cumsum(backoff_logs(totals, ending, first, backoff))])
        return pa.table({"doc_id": documents.column(0), "n_words": pa.array(np.diff(first), pa.int64()), "log_score": pa.array(sums[first[1:]] - sums[first[:-1]])})

    return score


def score_documents(documents: DataFrame, order: int = 3, backoff: float = 0.4, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, n_words, log_score, mean_log_score) of every row.

    A word scores count(n-gram) / count(its context) for the longest n-gram, up
    to ``order`` words, that another document holds, times ``backoff`` for each
    length given up; a word that no other document holds counts as one in all
    their words. A-Z are lower-cased. Texts without words score 0 with a null
    mean. Repeated rows count as documents of their own. An empty table gives an
    empty result; other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = total // PARTITION_BYTES + 8
    blocks = documents.mapInArrow(_pack(block_bytes), "block long, packed binary").repartition("block")
    questions = blocks.mapInArrow(_ask(order, partitions), "partition int, block long, size long, steps binary, counts binary")
    answers = questions.groupBy("partition").applyInArrow(_answer, "partition int, block long, size long, elsewhere binary")
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block"))
    scored = scored.applyInArrow(_score(order, partitions, backoff), "doc_id long, n_words long, log_score double")
    return scored.withColumn("mean_log_score", F.try_divide("log_score", "n_words"))


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored with the counts of all others' n-grams of up to three words."""
    return score_documents(read_table(spark, data_dir, "documents"))

"""Pack tokenised documents into sequences of fixed capacity.

Only lengths matter for packing, and there are at most ``capacity`` different
ones, so the plan is made on a histogram: how many pieces of each length exist.
Pieces longer than a third of the capacity are matched greedily, the longest
with the longest partner that still fits, at most two to a sequence; shorter
ones then go into the tightest gap that holds them. The plan says, for each
length, which sequences and offsets its 1st, 2nd, ... n-th piece take. Pieces
get their number among equals from per-task counts, so nothing is sorted and
no task sees more than its own rows.
"""

from __future__ import annotations

import bisect
import os
import zlib

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halftime.llm.tables import read_table, store
from halftime.llm.tokens import word_ids

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long"


def _cut(tokenizer_path: str, capacity: int, end_id: int):
    def cut(batches):
        words = word_ids(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        seen = np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = words.text_ids(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc, piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECE_SCHEMA.split(", ")])

    return cut


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Plan for so many pieces of each length.

    Returns (length, first piece, count, first sequence, offset) runs: pieces
    first to first + count - 1 of that length go to consecutive sequences.
    """
    left = {length: count for length, count in sorted(counts.items()) if count}
    used = dict.fromkeys(left, 0)
    runs, sequences = [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens -> (first sequence, count)
    open_gaps: list[int] = []

    def open_gap(free, sequence, count):
        if free not in gaps:
            gaps[free] = []
            bisect.insort(open_gaps, free)
        gaps[free].append((sequence, count))

    def place(length, count, sequence, free):
        runs.append((length, used[length], count, sequence, capacity - free))
        used[length] += count
        left[length] -= count
        if free > length:
            open_gap(free - length, sequence, count)

    large = [length for length in left if 3 * length > capacity]
    for length in reversed(large):
        while left[length]:
            fit = bisect.bisect_right(large, min(capacity - length, length)) - 1
            while fit >= 0 and left[large[fit]] < 1 + (large[fit] == length):
                fit -= 1
            partner = large[fit] if fit >= 0 else None
            count = left[length] if partner is None else left[length] // 2 if partner == length else min(left[length], left[partner])
            sequence, sequences = sequences, sequences + count
            if partner is None:
                place(length, count, sequence, capacity)
            else:
                runs.append((length, used[length], count, sequence, 0))
                used[length] += count
                left[length] -= count
                place(partner, count, sequence, capacity - length)
    for length in [x for x in reversed(left) if 3 * x <= capacity]:
        while left[length]:
            at = bisect.bisect_left(open_gaps, length)
            if at == len(open_gaps):
                # New sequences, each filled with this length as often as it fits.
                count = -(-left[length] // (capacity // length))
                open_gap(capacity, sequences, count)
                sequences += count
                continue
            free = open_gaps[at]
            sequence, count = gaps[free].pop()
            if not gaps[free]:
                del gaps[free]
                open_gaps.pop(at)
            if count > left[length]:
                open_gap(free, sequence + left[length], count - left[length])
                count = left[length]
            place(length, count, sequence, free)
    return runs


def _assign(runs: list[tuple[int, int, int, int, int]], capacity: int):
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    stride = int(table[:, 1].max(initial=0)) + 1
    keys = table[:, 0] * stride + table[:, 1]

    def assign(batches):
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            run = np.searchsorted(keys, length * stride + np.minimum(number, stride - 1), side="right") - 1
            batch["sequence_id"] = table[run, 3] + number - table[run, 1]
            batch["offset"] = table[run, 4]
            yield batch.drop(columns=["number"])

    return assign


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A document's ids are its text's, then ``end_id``; a null or empty text is
    that one id. Only documents longer than ``capacity`` are cut. Repeated rows
    are packed as often as they occur. An empty table gives an empty result.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = store(rows.mapInPandas(_cut(tokenizer_path, capacity, end_id), PIECE_SCHEMA))
    # At most one row per length and task.
    counts = store(pieces.groupBy("length", "task").agg(F.count("*").alias("pieces")))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    histogram = {r.length: r.pieces for r in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    plan = pack_lengths(histogram, capacity)
    numbered = pieces.join(offsets, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("number") + F.col("before")).alias("number")
    )
    return numbered.mapInPandas(_assign(plan, capacity), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), path)

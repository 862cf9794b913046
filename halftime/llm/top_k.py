"""Exact top-k inner-product search with a pivot table.

Distances from every vector to a few pivots are computed once. For a query,
the largest difference between its own and a candidate's pivot distances is a
lower bound of their distance, and with the two lengths an upper bound of
their inner product. Candidates with the highest bounds are evaluated first;
then only those whose bound reaches the k-th best score so far, so the result
is exact.

Queries and candidates are packed into blocks of bounded size, and both are dealt
to groups. A task holds the queries of one group and meets the candidates of
another block by block; it returns k rows per query at most, and the k best of
all tasks are kept per query. A block travels once for each group of the other
side, so neither the number of tasks nor the rows that travel grow with the
number of pairs of blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halftime.llm.tables import read_table, store

BLOCK_SCHEMA = "rows int, width int, kind string, ids binary, vectors binary"
#: Candidates evaluated before the stopping bound is set.
STEP = 256
#: Queries whose bounds are held at once.
STRIPE = 16
#: Query and candidate groups where there are so many blocks, and the blocks of a
#: group from which on there are more groups.
QUERY_GROUPS, CANDIDATE_GROUPS, GROUP_BLOCKS = 8, 64, 64


def quantise(vectors: DataFrame, scale: int, id_column: str, vector_column: str) -> DataFrame:
    """(vec_id, vector of longs floor(scale * x)); vectors that are null or hold null
    or non-finite components are dropped."""
    vector = F.col(vector_column).cast("array<double>")
    usable = vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(usable).select(F.col(id_column).alias("vec_id"), F.transform(vector, lambda x: F.floor(x * F.lit(float(scale)))).alias("vector"))


def _pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    vectors, pivots = vectors.astype(np.float64), pivots.astype(np.float64)
    square = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1)[None] - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def _pack(block_rows: int):
    """Rows to blocks of one vector length each, in the smallest type that holds them."""

    def block(width, ids, vectors):
        ids, vectors = np.array(ids, np.int64), np.array(vectors, np.int64).reshape(len(ids), width)
        kind = np.promote_types(np.min_scalar_type(min(vectors.min(initial=0), -1)), np.min_scalar_type(-1 - max(vectors.max(initial=0), 0)))
        return {"rows": len(ids), "width": width, "kind": kind.str, "ids": ids.tobytes(), "vectors": vectors.astype(kind).tobytes()}

    def pack(batches):
        held: dict[int, tuple[list, list]] = {}
        for batch in batches:
            for i, vector in zip(batch["vec_id"], batch["vector"]):
                ids, rows = held.setdefault(len(vector), ([], []))
                ids.append(i)
                rows.append(vector)
                if len(ids) == block_rows:
                    yield pd.DataFrame([block(len(vector), *held.pop(len(vector)))])
        for width, (ids, rows) in held.items():
            yield pd.DataFrame([block(width, ids, rows)])

    return pack


def _unpack(row) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row.ids, np.int64), np.frombuffer(row.vectors, row.kind).reshape(row.rows, row.width).astype(np.int64)


def _bounds(query_lengths, query_pivots, lengths, pivots) -> np.ndarray:
    """Upper bound of every query's inner product with every candidate."""
    gap = np.zeros((len(query_lengths), len(lengths)), np.float32)
    difference = np.empty_like(gap)
    for own, other in zip(query_pivots.T.astype(np.float32), pivots.T.astype(np.float32)):
        np.subtract(own[:, None], other, out=difference)
        np.maximum(gap, np.abs(difference, out=difference), out=gap)
    # Scores are whole numbers; the rest covers the rounding of single precision.
    scale = query_lengths.max(initial=0) + lengths.max(initial=0) + query_pivots.max(initial=0) ** 2 + pivots.max(initial=0) ** 2
    slack = 0.5 + 2e-6 * scale
    return (lengths.astype(np.float32) / 2 - gap * gap / 2) + (query_lengths[:, None] / 2 + slack).astype(np.float32)


def best_matches(query_ids, queries, query_pivots, ids, vectors, pivots, k: int, reached: np.ndarray):
    """Exact top k of one block for each query: (query row, candidate rows, scores).
    Scores below ``reached``, the k-th best of earlier blocks, are left out."""
    lengths, query_lengths = ((x.astype(np.float64) ** 2).sum(axis=1) for x in (vectors, queries))
    # Floats that hold these sums exactly multiply much faster than longs.
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(vectors.shape[1], 1)
    exact = np.float32 if largest < 2**23 else np.float64 if largest < 2**52 else np.int64
    vectors, queries = vectors.astype(exact), queries.astype(exact)
    first = max(STEP, k)
    for low in range(0, len(queries), STRIPE):
        high = min(low + STRIPE, len(queries))
        bounds = _bounds(query_lengths[low:high], query_pivots[low:high], lengths, pivots)
        bounds[query_ids[low:high, None] == ids] = -np.inf
        # The candidates with the highest bounds come first. The k-th score they
        # reach is where a query stops: no bound below it can enter the top k.
        least = reached[low:high].copy()
        if len(ids) > first and not (least > -np.inf).all():
            leading = np.argpartition(bounds, -first, axis=1)[:, -first:]
            for q, part in enumerate(leading):
                part = part[bounds[q, part] > -np.inf]
                if len(part) >= k:
                    least[q] = max(least[q], np.partition(np.take(vectors, part, axis=0) @ queries[low + q], -k)[-k])
        open_ = (bounds >= least[:, None]) & (bounds > -np.inf)
        # Queries of a stripe share one product over the candidates any of them needs.
        needed = np.flatnonzero(open_.any(axis=0))
        scores = queries[low:high] @ (vectors if len(needed) == len(ids) else vectors[needed]).T
        for q, found in enumerate(scores):
            able = np.flatnonzero((found >= least[q]) & open_[q, needed])
            best = able[np.lexsort((ids[needed[able]], -found[able]))[:k]]
            yield low + q, needed[best], found[best].astype(np.int64)


class _Held:
    """Queries of one length with the best matches found so far."""

    def __init__(self, blocks: list, pivots: np.ndarray, k: int):
        self.ids, self.vectors = (np.concatenate(c) for c in zip(*blocks))
        self.pivots, self.k = pivots, k
        self.distances = _pivot_distances(self.vectors, pivots)
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(self.ids)
        self.reached = np.full(len(self.ids), -np.inf)

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        distances = _pivot_distances(vectors, self.pivots)
        for q, best, scores in best_matches(self.ids, self.vectors, self.distances, ids, vectors, distances, self.k, self.reached):
            if len(best):
                others, values = np.append(self.found[q][0], ids[best]), np.append(self.found[q][1], scores)
                order = np.lexsort((others, -values))[: self.k]
                self.found[q] = others[order], values[order]
                if len(order) == self.k:
                    self.reached[q] = values[order[-1]]

    def rows(self) -> pd.DataFrame:
        others, scores = (np.concatenate(c) for c in zip(*self.found))
        return pd.DataFrame({"query_id": np.repeat(self.ids, [len(f[0]) for f in self.found]), "vec_id": others, "score": scores})


def _search(k: int, pivots: dict[int, np.ndarray]):
    """Blocks sorted by meeting, queries first, to the best matches of each meeting."""

    def search(batches):
        meeting, waiting, held = None, {}, {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.meeting != meeting:
                    yield from (h.rows() for h in held.values())
                    meeting, waiting, held = row.meeting, {}, {}
                if not row.candidate:
                    waiting.setdefault(row.width, []).append(_unpack(row))
                    continue
                if row.width in waiting:
                    held[row.width] = _Held(waiting.pop(row.width), pivots.get(row.width, np.zeros((1, row.width))), k)
                if row.width in held:
                    held[row.width].meet(*_unpack(row))
        yield from (h.rows() for h in held.values())

    return search


def top_k_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 20, scale: int = 64, pivots: int = 16, query_rows: int = 1024, block_rows: int = 16384, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest integer scores.

    Components become floor(scale * x). A query never meets rows with its own
    id; ties go to the smaller id. Queries and candidates that are null or hold
    null or non-finite components take no part, nor do rows without an id, and
    only vectors of the query's length are compared. Empty input gives an empty result.
    """
    asked, rows = (quantise(side, scale, id_column, vector_column).where("vec_id is not null") for side in (queries, vectors))
    rows = store(rows)
    # Any vectors serve as pivots: the bound holds for all of them.
    chosen: dict[int, list] = {}
    for row in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect():
        chosen.setdefault(len(row.vector), []).append(row.vector)
    table = {width: np.array(v, np.int64).reshape(len(v), width) for width, v in chosen.items()}

    def blocks(frame: DataFrame, size: int, groups: int) -> tuple[DataFrame, int]:
        parts = frame.count() // size + 1
        groups = max(min(parts, groups), -(-parts // GROUP_BLOCKS))
        packed = store(frame.repartition(parts).mapInPandas(_pack(size), BLOCK_SCHEMA).withColumn("part", F.spark_partition_id()))
        return packed.withColumn("group", F.col("part") % groups).drop("part"), groups

    left, query_groups = blocks(asked, query_rows, QUERY_GROUPS)
    right, groups = blocks(rows, block_rows, CANDIDATE_GROUPS)
    # Every group of queries meets every group of candidates in a task of its own.
    left = left.withColumn("meeting", F.explode(F.transform(F.sequence(F.lit(0), F.lit(groups - 1)), lambda g: F.col("group") * groups + g)))
    right = right.withColumn("meeting", F.explode(F.transform(F.sequence(F.lit(0), F.lit(query_groups - 1)), lambda g: g * groups + F.col("group"))))
    met = left.withColumn("candidate", F.lit(False)).unionByName(right.withColumn("candidate", F.lit(True)))
    met = met.repartitionById(groups * query_groups, F.col("meeting").cast("int")).sortWithinPartitions("meeting", "candidate")
    found = met.mapInPandas(_search(k, table), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k_inner_products(vectors.where("vec_id % 20 = 0"), vectors)

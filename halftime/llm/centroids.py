"""Exact k-means on whole-number vectors, with distance bounds that last for rounds.

Every vector remembers two distances and the rounds in which they were measured:
the one to its own centroid and the one to the nearest other centroid. All
earlier centroids are kept, so a remembered distance is loosened by how far the
centroid lies from where it was then (the norm of its total displacement, which
is at most the sum of its moves). Only a vector whose loosened bounds overlap is
compared with all centroids again, exactly.

Vectors are packed into blocks once, and each round writes only the small
memory of each block. Both tables are bucketed by block, so a round joins them
without moving the vectors.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halftime.llm.tables import read_table, store
from halftime.llm.top_k import quantise
from halftime.session import fresh_dir

BLOCK_ROWS = 8192
MEMORY = np.dtype([("cluster", "<i4"), ("own", "<f4"), ("other", "<f4"), ("own_at", "<i2"), ("other_at", "<i2")])
#: Remembered distances are rounded to single precision; bounds closer than this are not trusted.
SLACK = 1e-6


def _pack(width: int, block_rows: int):
    """Rows to blocks: ids, and vectors in the narrowest whole-number type that fits."""

    def pack(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy().reshape(-1, width)
            for low in range(0, len(vectors), block_rows):
                part = vectors[low : low + block_rows]
                kind = next((k for k in ("<i2", "<i4") if abs(part).max(initial=0) <= np.iinfo(k).max), "<i8")
                ids = pa.array([batch.column("vec_id").slice(low, len(part)).to_pylist()], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array([number]), ids, pa.array([kind]), pa.array([part.astype(kind).tobytes()])], ["block", "ids", "kind", "vectors"])
                number += 1

    return pack


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Of every vector to every centroid; exact while they stay below 2 ** 52."""
    return (vectors**2).sum(axis=1)[:, None] - 2 * (vectors @ centroids.T) + (centroids**2).sum(axis=1)


def displacements(history: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(own, other): how far centroid c has moved since round r, and the most that
    any centroid but c has."""
    moved = np.stack([np.sqrt(((history[-1] - then) ** 2).sum(axis=1)) for then in history])
    others = np.repeat(moved[:, None, :], moved.shape[1], axis=1)
    others[:, np.arange(moved.shape[1]), np.arange(moved.shape[1])] = 0
    return moved, others.max(axis=2)


def reassign(vectors: np.ndarray, memory: np.ndarray | None, history: list[np.ndarray]) -> tuple[np.ndarray, int]:
    """(memory after this round, vectors compared with all centroids)."""
    now, centroids = len(history) - 1, history[-1]
    if memory is None:
        memory = np.zeros(len(vectors), MEMORY)
        failed = np.arange(len(vectors))
    else:
        memory = memory.copy()
        moved, others = displacements(history)
        least_other = (memory["other"] - others[memory["other_at"], memory["cluster"]]) * (1 - SLACK) - SLACK
        failed = np.flatnonzero((memory["own"] + moved[memory["own_at"], memory["cluster"]]) * (1 + SLACK) >= least_other)
        # Measure the distance to the own centroid before all others.
        gap = vectors[failed] - centroids[memory["cluster"][failed]]
        memory["own"][failed], memory["own_at"][failed] = np.sqrt((gap**2).sum(axis=1)), now
        failed = failed[memory["own"][failed] * (1 + SLACK) >= least_other[failed]]
    if len(failed):
        found = squared_distances(vectors[failed], centroids)
        rows, nearest = np.arange(len(failed)), found.argmin(axis=1)
        own = found[rows, nearest]
        found[rows, nearest] = np.inf
        fresh = np.zeros(len(failed), MEMORY)
        fresh["cluster"], fresh["own"], fresh["other"] = nearest, np.sqrt(own), np.sqrt(found.min(axis=1))
        fresh["own_at"] = fresh["other_at"] = now
        memory[failed] = fresh
    return memory, len(failed)


def cluster_sums(vectors: np.ndarray, clusters: np.ndarray, count: int) -> np.ndarray:
    """A row for each cluster: number of vectors, then the sum of each component."""
    sums = np.zeros((count, vectors.shape[1] + 1), np.int64)
    order = np.argsort(clusters, kind="stable")
    present, starts = np.unique(clusters[order], return_index=True)
    if len(present):
        sums[present, 0] = np.diff(np.append(starts, len(order)))
        sums[present, 1:] = np.add.reduceat(vectors[order].astype(np.int64), starts)
    return sums


def _blocks(batches):
    """(block, ids, vectors, memory) of each row."""
    for batch in batches:
        rows = {name: batch.column(name) for name in batch.schema.names}
        for i in range(batch.num_rows):
            ids = rows["ids"][i].values if "ids" in rows else None
            vectors = np.frombuffer(rows["vectors"][i].as_buffer(), rows["kind"][i].as_py())
            memory = np.frombuffer(rows["memory"][i].as_buffer(), MEMORY) if "memory" in rows else None
            yield rows["block"][i].as_py(), ids, vectors.astype(np.float64), memory


def _round(history: list[np.ndarray]):
    def run(batches):
        count, width = history[-1].shape
        for block, _, vectors, memory in _blocks(batches):
            vectors = vectors.reshape(-1, width)
            memory, compared = reassign(vectors, memory, history)
            sums = cluster_sums(vectors, memory["cluster"], count)
            columns = [pa.array([block]), pa.array([memory.tobytes()]), pa.array([sums.tobytes()]), pa.array([compared])]
            yield pa.RecordBatch.from_arrays(columns, ["block", "memory", "sums", "compared"])

    return run


def _final(centroids: np.ndarray):
    def run(batches):
        for _, ids, vectors, memory in _blocks(batches):
            gap = vectors.reshape(-1, centroids.shape[1]) - centroids[memory["cluster"]]
            columns = [ids, pa.array(memory["cluster"]), pa.array((gap**2).sum(axis=1).astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return run


def _added(batches):
    """The sums of all blocks of a task in one row."""
    total = None
    for batch in batches:
        for sums in batch.column("sums"):
            found = np.frombuffer(sums.as_buffer(), np.int64)
            total = found if total is None else total + found
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.int64()))], ["sums"])


class _Bucketed:
    """Tables with one row a block, bucketed alike; ``drop`` forgets their names."""

    def __init__(self, spark: SparkSession, buckets: int):
        self.spark, self.buckets, self.names = spark, buckets, []

    def store(self, frame: DataFrame) -> DataFrame:
        name = f"blocks_{uuid.uuid4().hex}"
        path = fresh_dir(self.spark, "llm")
        frame.write.option("path", path).bucketBy(self.buckets, "block").sortBy("block").saveAsTable(name, format="parquet")
        self.names.append(name)
        return self.spark.table(name)

    def drop(self) -> None:
        for name in self.names:  # external tables: their files stay
            self.spark.sql(f"DROP TABLE {name}")


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, width: int, scale: int = 256, seed: int = 2, block_rows: int = BLOCK_ROWS, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of
    every vector with ``width`` finite components; other rows are left out.

    Components become floor(scale * x). The vectors with the smallest SHA-256 of
    ``seed:id`` are the first centroids, all of them if they are fewer than
    ``clusters``. Each round gives every vector to its nearest centroid (ties: the
    smaller number), then moves each centroid to the floor of its vectors' mean;
    one without vectors stays. Repeated ids are separate vectors; a null id is
    kept and comes last among the first centroids. Results are exact while squared
    distances stay below 2 ** 52.
    """
    spark = vectors.sparkSession
    usable = quantise(vectors.where(F.size(vector_column) == width), scale, id_column, vector_column)
    usable = usable.select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    history = [np.array([row.vector for row in first], np.float64)]

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables = _Bucketed(spark, max(1, min(tasks, vectors.count() // (4 * block_rows))))
    packed = usable.mapInArrow(_pack(width, block_rows), "block long, ids array<long>, kind string, vectors binary")
    packed = tables.store(packed.repartition(tables.buckets, "block"))
    memory = None
    for number in range(rounds + 1):
        seen = packed.select("block", "kind", "vectors")
        seen = seen if memory is None else seen.join(memory.select("block", "memory"), "block")
        memory = tables.store(seen.mapInArrow(_round(history), "block long, memory binary, sums binary, compared long"))
        if number < rounds:
            history.append(_moved(memory, history[-1]))

    final = packed.join(memory.select("block", "memory"), "block")
    final = store(final.mapInArrow(_final(history[-1]), "vec_id long, cluster int, distance long"))
    tables.drop()
    digests = [hashlib.sha256(",".join(str(int(x)) for x in centroid).encode()).hexdigest() for centroid in history[-1]]
    inertia = final.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.withColumn("inertia", final.agg(F.sum("distance")).scalar())
    inertia = inertia.withColumn("centroid_sha256", F.get(F.array(*map(F.lit, digests)), F.col("cluster")))
    return final.join(F.broadcast(inertia), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _moved(memory: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The next centroids, from the sums that each block left: added up in every
    task, then over tasks; one number a component reaches the driver."""
    parts = memory.select("sums").mapInArrow(_added, "sums array<long>")
    totals = parts.select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("total"))
    sums = np.zeros(centroids.shape[0] * (centroids.shape[1] + 1), np.int64)
    for row in totals.collect():
        sums[row["at"]] = row.total
    sums = sums.reshape(len(centroids), -1)
    full = sums[:, 0] > 0
    moved = centroids.copy()
    moved[full] = sums[full, 1:] // sums[full, :1]
    return moved


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 40 clusters after 5 rounds."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"), clusters=40, rounds=5, width=64)

"""Near-duplicate vectors by randomised-rotation binary codes.

Vectors are put into buckets by the signs of random projections, in several
independent tables, so that a pair at the threshold meets in at least one
bucket with the wanted probability. Buckets hold a constant number of vectors
on average whatever the input's size: the number of signs follows from the
number of vectors, the number of tables from the wanted recall.

Inside a bucket each vector is known by the signs of its randomly rotated
coordinates and a stored correction factor. These give an unbiased estimate of
the inner product with any other vector and a confidence bound; only pairs
whose bound reaches the threshold are computed exactly in double precision.
A pair that meets in several tables counts in the first one only, so buckets
return link counts per vector and never pairs.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halftime.llm.components import connected_components
from halftime.llm.tables import read_table, store

#: Width of the confidence bound in standard deviations of the estimate.
CONFIDENCE = 4.0
#: Rows compared at once.
STRIPE = 512


@lru_cache(maxsize=8)
def random_rotation(dimension: int, seed: int = 7) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng([seed, dimension]).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


@lru_cache(maxsize=8)
def _projections(dimension: int, count: int) -> np.ndarray:
    blocks = [random_rotation(dimension, 1000 + i) for i in range(-(-max(count, 1) // dimension))]
    return np.concatenate(blocks, axis=1)[:, :count]


def unit_vector(values) -> np.ndarray | None:
    """The vector at length one, or None if it is null, zero, empty or not finite."""
    if values is None:
        return None
    vector = np.asarray(values, dtype=np.float64)
    if not len(vector) or not np.isfinite(vector).all():
        return None
    vector = vector / (np.abs(vector).max() or 1.0)
    length = math.sqrt(float(vector @ vector))
    return vector / length if length else None


def table_plan(count: int, threshold: float, recall: float, bucket_rows: int) -> tuple[int, int]:
    """(signs per table, tables) for so many vectors."""
    signs = max(0, math.ceil(math.log2(max(count, 1) / bucket_rows)))
    meet = (1 - math.acos(threshold) / math.pi) ** signs
    return signs, 1 if signs == 0 else math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _sketch(signs: int, tables: int):
    weights = 1 << np.arange(signs, dtype=np.int64)

    def sketch(batches):
        for batch in batches:
            found = [(i, v) for i, v in zip(batch["vec_id"], batch["vector"].map(unit_vector)) if v is not None]
            by_width: dict[int, list] = {}
            for i, v in found:
                by_width.setdefault(len(v), []).append((i, v))
            for width, rows in by_width.items():
                units = np.stack([v for _, v in rows])
                bits = (units @ _projections(width, signs * tables) > 0).reshape(len(rows), tables, signs)
                keys = (bits * weights).sum(axis=2) if signs else np.zeros((len(rows), tables), np.int64)
                ids = [i for i, _ in rows]
                yield pd.DataFrame({"vec_id": ids, "width": width, "keys": list(keys), "unit": [u.tobytes() for u in units]})

    return sketch


def _first_meetings(left: np.ndarray, right: np.ndarray, table: int) -> np.ndarray:
    """Pairs that share no bucket of an earlier table."""
    fresh = np.ones((len(left), len(right)), bool)
    for earlier in range(table):
        fresh &= left[:, earlier, None] != right[None, :, earlier]
    return fresh


def bucket_links(ids: np.ndarray, units: np.ndarray, keys: np.ndarray, chunk: np.ndarray, table: int, threshold: float):
    """Links inside one bucket: (links per row, smallest linked id reached).

    With two chunks only pairs across them are compared.
    """
    count, width = units.shape
    rotated = units @ random_rotation(width)
    codes = np.where(rotated > 0, 1.0, -1.0).astype(np.float32)
    factor = np.abs(rotated).sum(axis=1) / math.sqrt(width)  # inner product of a vector with its code
    spread = CONFIDENCE * np.sqrt(np.maximum(1 - factor**2, 0) / factor**2 / max(width - 1, 1))
    least_code = ((threshold - spread) * factor * math.sqrt(width)).astype(np.float32)
    query = rotated.astype(np.float32)
    across = chunk.min() != chunk.max()
    links = np.zeros(count, np.int64)
    root = np.arange(count)

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for low in range(0, count, STRIPE):
        high = min(low + STRIPE, count)
        near = query[low:high] @ codes[low:].T >= least_code[low:] - 1e-4
        near &= np.arange(low, count)[None, :] > np.arange(low, high)[:, None]
        near &= ids[low:high, None] != ids[None, low:]
        if across:
            near &= chunk[low:high, None] != chunk[None, low:]
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if not len(rows):
            continue
        exact = units[low + rows] @ units[low + columns].T >= threshold
        exact &= near[np.ix_(rows, columns)]
        new = exact & _first_meetings(keys[low + rows], keys[low + columns], table)
        np.add.at(links, low + rows, new.sum(axis=1))
        np.add.at(links, low + columns, new.sum(axis=0))
        for r, linked in zip(low + rows, exact):
            others = np.unique(root[low + columns[linked]])
            for other in others:
                a, b = find(r), find(other)
                root[max(a, b)] = min(a, b)
    roots = np.array([find(i) for i in range(count)])
    return links, roots


def _compare(threshold: float):
    def compare(key, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", kind="stable")
        ids = rows["vec_id"].to_numpy()
        units = np.stack([np.frombuffer(u, np.float64) for u in rows["unit"]])
        links, roots = bucket_links(ids, units, np.stack(rows["keys"].to_list()), rows["chunk"].to_numpy(), int(key[0]), threshold)
        out = pd.DataFrame({"vec_id": ids, "links": links, "root": ids[roots]})
        return out[(out.links > 0) | (out.root != out.vec_id)]

    return compare


def link_vectors(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.99, bucket_rows: int = 1024, chunk_rows: int = 2048, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Two vectors are linked when their cosine is at least ``threshold``; every
    link returned is exact, and at least ``recall`` of the links at the
    threshold are expected (more of closer ones). Vectors that are null, zero,
    empty or hold null or non-finite components link with nothing, and so do
    vectors of different lengths and rows without an id, whose component_id is
    null. Rows with one id are never linked with each other; each shows the links
    of them all, and others count a link for each of them. Buckets above ``chunk_rows`` are cut into chunks that are compared
    pair by pair in separate tasks.
    """
    vectors = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"))
    signs, tables = table_plan(vectors.count(), threshold, recall, bucket_rows)
    sketched = store(vectors.where("vec_id is not null").mapInPandas(_sketch(signs, tables), "vec_id long, width int, keys array<long>, unit binary"))

    spread = sketched.select("*", F.posexplode("keys").alias("table", "bucket"))
    place = ["table", "width", "bucket"]
    pieces = spread.groupBy(*place).agg(F.count("*").alias("rows")).where("rows > 1")
    pieces = pieces.select(*place, F.ceil(F.col("rows") / chunk_rows).cast("int").alias("chunks"))
    spread = spread.join(pieces, place).withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.col("chunks")).cast("int"))
    spread = spread.withColumn("other", F.explode(F.expr("sequence(0, chunks - 1)")))
    spread = spread.withColumn("low", F.least("chunk", "other")).withColumn("high", F.greatest("chunk", "other"))
    found = spread.select(*place, "low", "high", "vec_id", "keys", "unit", "chunk").groupBy(*place, "low", "high")
    found = store(found.applyInPandas(_compare(threshold), "vec_id long, links long, root long"))

    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    ids = vectors.select("vec_id").join(counts, "vec_id", "left").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return ids.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.95."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))

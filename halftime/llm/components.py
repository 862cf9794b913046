"""Connected components of an edge table by alternating star contraction.

Each step links every vertex to the smallest neighbour it knows, once over all
neighbours and once over the smaller ones, until only stars remain. Nothing is
gathered on the driver, and the minimum per vertex is combined before the
shuffle, so a vertex with very many edges is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halftime.llm.tables import store


def connected_components(edges: DataFrame) -> DataFrame:
    """(a, b) edges to (id, component): the smallest id each vertex reaches.

    Vertices without an edge to another vertex are absent. Null ends, loops
    and repeated edges are ignored.
    """
    edges = edges.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("m"))
    edges = store(edges.where("v > m").distinct())
    before = None
    while (state := _fingerprint(edges)) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("m").alias("v"), F.col("v").alias("m")))
        edges = _link_to_least(both, larger_only=True)
        edges = store(_link_to_least(edges, larger_only=False))
    return edges.select(F.col("v").alias("id"), F.col("m").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "m"))).first())


def _link_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Replace each vertex's edges (v, neighbour m) by edges to the least of them."""
    least = edges.groupBy("v").agg(F.min("m").alias("low")).withColumn("low", F.least("v", "low"))
    linked = edges.join(least, "v")
    if larger_only:
        linked = linked.where("m > v").select(F.col("m").alias("v"), F.col("low").alias("m"))
    else:
        linked = linked.select("m", "low").unionByName(least.select(F.col("v").alias("m"), "low"))
        linked = linked.where("m > low").select(F.col("m").alias("v"), F.col("low").alias("m"))
    return linked.distinct()

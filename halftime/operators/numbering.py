"""Position of each row within its group in a given order, without gathering a
group into one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sorts each whole
group inside a single task; one hot group (a season holding a third of all
matches, say) then lands on one executor. Here rows are range-partitioned on
(group, order) instead, so a large group is spread over many tasks. Each task
numbers its slice locally; a small table with one row per (task, group) - at
most ``partitions + groups`` rows - gives every slice its offset.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halftime.session import ensure_checkpoint_dir


def number_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of the row within its group.

    ``order_cols`` (column names or ``Column`` sort expressions, ascending
    unless given with ``.desc()``) must order the rows of a group totally,
    i.e. end with a unique key, so that the numbering is deterministic.
    """
    spark = df.sparkSession
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols] + order
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    # The slice layout is read twice (counts and numbering). Persisting keeps
    # one physical plan, hence one set of range bounds; a lost block is
    # recomputed from that same plan, and the sort makes row positions
    # deterministic, so both reads always agree.
    ranged = ranged.persist(StorageLevel.MEMORY_AND_DISK)
    gkeys = ["_slice"] + list(group_cols)
    slices = ranged.groupBy(*gkeys).agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_start"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0))).select(
        *gkeys, "_start", "_offset"
    )
    # Null-safe equality: a null group is a group of its own.
    renamed = slices.select(*[F.col(k).alias(f"_k_{k}") for k in gkeys], "_start", "_offset")
    cond = [ranged[k].eqNullSafe(renamed[f"_k_{k}"]) for k in gkeys]
    numbered = ranged.join(renamed, cond, "inner")
    numbered = numbered.withColumn(name, (F.col("_offset") + F.col("_pos") - F.col("_start") + 1).cast("int")).drop(
        "_slice", "_pos", "_start", "_offset", *[f"_k_{k}" for k in gkeys]
    )
    # The result is written to the reliable checkpoint folder: consumers get a
    # short lineage, and the persisted intermediate can be released.
    ensure_checkpoint_dir(spark)
    numbered = numbered.checkpoint(eager=True)
    ranged.unpersist()
    return numbered

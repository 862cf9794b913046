"""How much accuracy a fitted model loses when one feature is scrambled."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halftime.config import FEATURES, SEED
from halftime.operators.numbering import number_within_groups


def scrambled_rows(rows: DataFrame, repeats: int, seed: int = SEED) -> DataFrame:
    """Every row once for each repeat and feature, with that feature's value from
    another row, and once for each repeat as it is.

    ``variant`` tells the feature's position from 0, or their number for the row
    as it is. Rows are put into two random orders for each repeat, and a row takes
    values from the row at its own place in the other order.
    """
    spread = rows.select("id", "label", *FEATURES).withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))

    def shuffled(order: int) -> DataFrame:
        return number_within_groups(spread, ["repeat"], [F.xxhash64(F.lit(seed), F.lit(order), "repeat", "id"), F.col("id")], "place")

    givers = shuffled(1).select("repeat", "place", F.struct(*FEATURES).alias("given"))
    met = shuffled(0).join(givers, ["repeat", "place"]).withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(len(FEATURES)))))
    values = [F.when(F.col("variant") == at, F.col(f"given.{f}")).otherwise(F.col(f)).alias(f) for at, f in enumerate(FEATURES)]
    return met.select("place", "repeat", "variant", "label", *values)


def permutation_importance(rows: DataFrame, models: dict[str, Callable[[DataFrame], DataFrame]], repeats: int = 10, seed: int = SEED) -> DataFrame:
    """One row per model and feature: base_accuracy, drop and spread.

    ``models`` maps a name to a function that takes rows with id, label and the
    features, and returns id, label and the probability of class 1. Nothing is
    fitted. Right answers are counted as integers, so a feature with one value in
    all rows has a drop of exactly 0.
    """
    width = len(FEATURES) + 1
    variant = (F.col("repeat") * width + F.col("variant")).cast("long")
    numbered = scrambled_rows(rows, repeats, seed).withColumn("id", F.col("place") * (repeats * width) + variant)
    numbered = numbered.select("id", "label", *FEATURES)
    parts = [model(numbered).select(F.lit(name).alias("model"), "id", "label", "probability") for name, model in models.items()]
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.unionByName(part)
    number = F.col("id") % (repeats * width)
    right = ((F.col("probability") > 0.5) == (F.col("label") == 1)).cast("long")
    hits = scored.groupBy("model", (number % width).alias("variant"), F.floor(number / width).alias("repeat"))
    hits = hits.agg(F.sum(right).alias("right"), F.count("*").alias("rows"))
    found = hits.groupBy("model", "variant").agg(F.sum("right").alias("right"), F.sum("rows").alias("rows"), (F.stddev_pop("right") / F.max("rows")).alias("spread"))
    base = found.where(F.col("variant") == width - 1).select("model", F.col("right").alias("base"))
    names = F.array(*[F.lit(f) for f in FEATURES])
    return found.where(F.col("variant") < width - 1).join(base, "model").select(
        "model",
        F.get(names, F.col("variant").cast("int")).alias("feature"),
        (F.col("variant") + 1).cast("int").alias("position"),
        (F.col("base") / F.col("rows")).alias("base_accuracy"),
        ((F.col("base") - F.col("right")) / F.col("rows")).alias("drop"),
        "spread",
    )

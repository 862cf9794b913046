"""Standardisation with the training mean and population standard deviation
(a zero standard deviation is replaced by 1), booleans counted as 0/1."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halftime.config import FEATURES


def _num(name: str):
    return F.col(name).cast("double")


def scaler_stats(train: DataFrame, features=FEATURES) -> DataFrame:
    """``feature, position, mean, std`` in feature order, from one aggregation."""
    aggs = []
    for f in features:
        aggs.append(F.avg(_num(f)).alias(f"m_{f}"))
        aggs.append(F.stddev_pop(_num(f)).alias(f"s_{f}"))
    wide = train.agg(*aggs)
    pairs = ", ".join(f"'{f}', {i + 1}, `m_{f}`, `s_{f}`" for i, f in enumerate(features))
    long = wide.selectExpr(f"stack({len(features)}, {pairs}) AS (feature, position, mean, std)")
    return long.select(
        "feature",
        F.col("position").cast("int"),
        F.col("mean").cast("double"),
        F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).cast("double").alias("std"),
    )


def scale_columns(table: DataFrame, stats: DataFrame, features=FEATURES, keep=("id",)) -> DataFrame:
    """Every row standardised with ``stats`` (one row of 27 mean and std pairs)."""
    wide = stats.groupBy().pivot("feature", list(features)).agg(F.first(F.struct("mean", "std")))
    # One scalar subquery holding every (mean, std) pair; Spark computes it once.
    st = wide.select(F.struct(*[F.col(f) for f in features])).scalar()
    return table.select(
        *keep, *[((_num(f) - st[f]["mean"]) / st[f]["std"]).alias(f) for f in features]
    )


def past_seasons(table: DataFrame) -> DataFrame:
    """Rows of seasons before the latest one."""
    return table.filter(F.col("season") < table.select(F.max("season")).scalar())


def _stand_in_sql():
    from halftime.plans.features import MATCH_FEATURE_TABLE_SQL

    head = f"""WITH f AS ({MATCH_FEATURE_TABLE_SQL}),
past AS (SELECT * FROM f WHERE season < (SELECT max(season) FROM f)),
st AS (SELECT {', '.join(f"avg(CAST({x} AS DOUBLE)) AS m_{x}, stddev_pop(CAST({x} AS DOUBLE)) AS s_{x}" for x in FEATURES)} FROM past)"""
    stats = head + "\n" + "\nUNION ALL ".join(
        f"SELECT '{x}' AS feature, {i + 1} AS position, m_{x} AS mean, CASE WHEN s_{x} = 0 THEN 1.0e0 ELSE s_{x} END AS std FROM st"
        for i, x in enumerate(FEATURES)
    )
    scaled = head + "\nSELECT f.id, " + ", ".join(
        f"(CAST(f.{x} AS DOUBLE) - m_{x}) / (CASE WHEN s_{x} = 0 THEN 1.0e0 ELSE s_{x} END) AS {x}" for x in FEATURES
    ) + " FROM f, st"
    return stats, scaled


SCALER_STATS_SQL, SCALED_FEATURES_SQL = _stand_in_sql()

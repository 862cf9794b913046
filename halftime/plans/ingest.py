"""Ingest of the raw match file, ball feed and trial log into clean tables,
with invalid rows sent to a quarantine output together with the reason.

Each input is read once: rows are tagged with a reason (null when valid) and
written in a single pass partitioned by ``quarantined``; the clean table is
read back from that write, so later steps never recompute the raw scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halftime.functions.columns import normalise_text_columns
from halftime.operators.sqlparts import ND, NM
from halftime.operators.trials import trial_log_ingest as _trial_split


def write_split(tagged: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write rows with a null ``reason`` as clean and the rest as quarantine.

    Returns ``(clean, quarantine)`` read back from ``out_dir``.
    """
    spark = tagged.sparkSession
    tagged = tagged.withColumn("quarantined", F.col("reason").isNotNull())
    tagged.write.mode("errorifexists").partitionBy("quarantined").parquet(out_dir)
    schema = T.StructType([f for f in tagged.schema.fields if f.name != "quarantined"] + [T.StructField("quarantined", T.BooleanType())])
    back = spark.read.schema(schema).parquet(out_dir)
    clean = back.filter(~F.col("quarantined")).drop("quarantined", "reason")
    quarantine = back.filter(F.col("quarantined")).drop("quarantined")
    return clean, quarantine


def tag_matches(matches: DataFrame) -> DataFrame:
    """Missing tokens nulled, ``season_year`` added after ``season``, reason set
    for rows without a four-digit season, with equal sides or a missing side."""
    m = normalise_text_columns(matches)
    digits = F.regexp_extract(F.col("season"), "([0-9]{4})", 1)
    year = F.when(digits != "", digits.cast("int"))
    reason = (
        F.when(year.isNull(), F.lit("season without a four-digit year"))
        .when(F.col("team1").isNull() | F.col("team2").isNull(), F.lit("missing team"))
        .when(F.col("team1") == F.col("team2"), F.lit("team1 equals team2"))
    )
    cols = []
    for name in m.columns:
        cols.append(F.col(name))
        if name == "season":
            cols.append(year.alias("season_year"))
    return m.select(*cols, reason.alias("reason"))


def matches_ingest(matches: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    return write_split(tag_matches(matches), out_dir)


def tag_deliveries(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Missing tokens nulled, exact copies dropped, reason set for unknown
    matches and out-of-range innings or overs.

    Rows are shuffled once, by match: copies meet there, and so do balls and
    known matches where these are too many to broadcast. The balls of a match
    stay together, which keeps the shuffle and the written table small.
    """
    d = normalise_text_columns(deliveries).repartition("match_id").dropDuplicates()
    ids = matches.select(F.col("id").alias("_known")).distinct()
    j = d.join(ids, d["match_id"] == ids["_known"], "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown match"))
        .when(~F.coalesce(F.col("inning").between(1, 4), F.lit(False)), F.lit("inning out of range"))
        .when(~F.coalesce(F.col("over").between(0, 19), F.lit(False)), F.lit("over out of range"))
    )
    return j.select(*d.columns, reason.alias("reason"))


def deliveries_ingest(deliveries: DataFrame, matches: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    return write_split(tag_deliveries(deliveries, matches), out_dir)


def trial_log_ingest(trials: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean trial table (one row per trial) written to ``out_dir/clean``,
    malformed trials with their reason to ``out_dir/quarantine``."""
    clean, quarantine = _trial_split(trials)
    clean_dir, q_dir = os.path.join(out_dir, "clean"), os.path.join(out_dir, "quarantine")
    clean.write.mode("errorifexists").parquet(clean_dir)
    quarantine.write.mode("errorifexists").parquet(q_dir)
    spark = trials.sparkSession
    return spark.read.parquet(clean_dir), spark.read.parquet(q_dir)


MATCHES_INGEST_SQL = f"""WITH {NM}, x AS (SELECT *, CASE WHEN regexp_extract(season, '([0-9]{{4}})', 1) <> ''
  THEN CAST(regexp_extract(season, '([0-9]{{4}})', 1) AS INTEGER) END AS season_year FROM nm)
SELECT id, season, season_year, city, match_date, match_type, player_of_match, venue, team1, team2, toss_winner,
  toss_decision, winner, result, result_margin, target_runs, umpire1, umpire2, ingested_at
FROM x WHERE season_year IS NOT NULL AND team1 IS NOT NULL AND team2 IS NOT NULL AND team1 <> team2"""

DELIVERIES_INGEST_SQL = f"""WITH {ND}
SELECT DISTINCT * FROM nd WHERE match_id IN (SELECT id FROM matches) AND inning BETWEEN 1 AND 4 AND "over" BETWEEN 0 AND 19"""

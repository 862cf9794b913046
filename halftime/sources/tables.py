"""Readers for the five raw tables, from Parquet or CSV, always with a declared schema.

Declaring the schema keeps column types stable across files and lets Spark
skip schema inference; with Parquet, Catalyst still pushes filters and the
column projection of every job into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halftime.config import SCENARIO_NUMERIC_FIELDS
from halftime.functions.columns import normalise_text_columns

MATCHES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("season", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("match_date", T.DateType()),
        T.StructField("match_type", T.StringType()),
        T.StructField("player_of_match", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("team1", T.StringType()),
        T.StructField("team2", T.StringType()),
        T.StructField("toss_winner", T.StringType()),
        T.StructField("toss_decision", T.StringType()),
        T.StructField("winner", T.StringType()),
        T.StructField("result", T.StringType()),
        T.StructField("result_margin", T.DoubleType()),
        T.StructField("target_runs", T.IntegerType()),
        T.StructField("umpire1", T.StringType()),
        T.StructField("umpire2", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

DELIVERIES_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("inning", T.IntegerType()),
        T.StructField("batting_team", T.StringType()),
        T.StructField("bowling_team", T.StringType()),
        T.StructField("over", T.IntegerType()),
        T.StructField("ball", T.IntegerType()),
        T.StructField("batter", T.StringType()),
        T.StructField("bowler", T.StringType()),
        T.StructField("non_striker", T.StringType()),
        T.StructField("batsman_runs", T.IntegerType()),
        T.StructField("extra_runs", T.IntegerType()),
        T.StructField("total_runs", T.IntegerType()),
        T.StructField("extras_type", T.StringType()),
        T.StructField("is_wicket", T.IntegerType()),
        T.StructField("player_dismissed", T.StringType()),
        T.StructField("dismissal_kind", T.StringType()),
        T.StructField("fielder", T.StringType()),
        T.StructField("feed_ts", T.TimestampNTZType()),
    ]
)

HOME_GROUNDS_SCHEMA = T.StructType(
    [T.StructField("team", T.StringType()), T.StructField("venue", T.StringType())]
)

_SPACE_ENTRY = T.StructType(
    [
        T.StructField("class_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("step", T.DoubleType()),
        T.StructField("default", T.DoubleType()),
        T.StructField("sampling", T.StringType()),
    ]
)
_OBSERVATION = T.StructType(
    [
        T.StructField("step", T.LongType()),
        T.StructField("value", T.ArrayType(T.DoubleType())),
    ]
)
_METRIC = T.StructType(
    [
        T.StructField("direction", T.StringType()),
        T.StructField("observations", T.ArrayType(_OBSERVATION)),
    ]
)

TUNING_TRIALS_SCHEMA = T.StructType(
    [
        T.StructField("trial_uid", T.StringType()),
        T.StructField("study", T.StringType()),
        T.StructField("trial_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("best_step", T.LongType()),
        T.StructField("input_width", T.IntegerType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("config_hash", T.StringType()),
        T.StructField("space", T.ArrayType(_SPACE_ENTRY)),
        T.StructField("hp_values", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("metrics", T.MapType(T.StringType(), _METRIC)),
    ]
)

SCENARIOS_SCHEMA = T.StructType(
    [
        T.StructField("scenario_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("team1", T.StringType()),
        T.StructField("team2", T.StringType()),
        T.StructField("toss_winner", T.StringType()),
        T.StructField("venue", T.StringType()),
    ]
    + [
        T.StructField(
            name, T.DoubleType() if name == "best_economy" else T.IntegerType()
        )
        for name in SCENARIO_NUMERIC_FIELDS
    ]
)

SCHEMAS = {
    "matches": MATCHES_SCHEMA,
    "deliveries": DELIVERIES_SCHEMA,
    "home_grounds": HOME_GROUNDS_SCHEMA,
    "tuning_trials": TUNING_TRIALS_SCHEMA,
    "scenarios": SCENARIOS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw table from CSV files with a header line.

    Columns are found by name, in any order; columns that a file lacks are
    absent from the result, so a job that needs them fails. Missing-value
    tokens become null before text becomes numbers. Quoted fields may hold line
    breaks, so one file is one task: deliver a large feed as many files.
    """
    options = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "encoding": "UTF-8"}
    text = normalise_text_columns(spark.read.options(**options).csv(path))
    return text.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields if f.name in text.columns])


def read_matches(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "matches")


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "deliveries")


def read_home_grounds(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "home_grounds")


def read_tuning_trials(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "tuning_trials")


def read_scenarios(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "scenarios")

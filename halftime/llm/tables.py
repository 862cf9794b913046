"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halftime.session import fresh_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def store(frame: DataFrame) -> DataFrame:
    """Write the frame to a new folder that every executor sees and read it back.

    This cuts the lineage, so a lost executor costs only its own tasks, and
    gives the optimiser the table's true size for its choice of joins.
    """
    spark = frame.sparkSession
    path = fresh_dir(spark, "llm")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)

"""Shared fixtures: one local Spark session, the test-table folders and a
DuckDB connection over the same Parquet files for reference SQL."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("matches", "deliveries", "home_grounds", "tuning_trials", "scenarios")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("halftime-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="halftime-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object and any(isinstance(v, datetime.date) for v in df[c].dropna().head(5)):
            df[c] = pd.to_datetime(df[c])
        if df[c].dtype == object or str(df[c].dtype).startswith("string"):
            df[c] = df[c].astype(object).where(df[c].notna(), None)
        elif str(df[c].dtype) == "bool" or str(df[c].dtype) == "boolean":
            df[c] = df[c].astype(object)
    return df.sort_values(list(df.columns), na_position="first", key=_sort_key).reset_index(drop=True)


def _sort_key(s: pd.Series):
    if s.dtype == object:
        return s.map(lambda v: (v is None, str(v)))
    return s


def assert_same_rows(spark_df, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    """Same columns in the same order and the same bag of rows."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    g, e = _canon(got), _canon(expected)
    for c in g.columns:
        for a, b in zip(g[c].tolist(), e[c].tolist()):
            if _missing(a) or _missing(b):
                # pandas turns null doubles into NaN, so null and NaN compare equal here.
                assert _missing(a) and _missing(b), (c, a, b)
            elif isinstance(a, float) or isinstance(b, float):
                if math.isinf(a) or math.isinf(b):
                    assert a == b, (c, a, b)
                else:
                    assert math.isclose(a, b, rel_tol=rtol, abs_tol=1e-12), (c, a, b)
            else:
                assert a == b, (c, a, b)


def _missing(v) -> bool:
    if v is None or v is pd.NA or v is pd.NaT:
        return True
    return isinstance(v, float) and math.isnan(v)

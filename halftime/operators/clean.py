"""Cleaning steps: missing tokens to null, resolved matches, season years,
first-innings and legal balls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halftime.config import MISSING_TOKENS
from halftime.functions.columns import legal_ball, normalise_text_columns, season_year
from halftime.operators.sqlparts import FI, LEGAL, ND, NM, TOKENS
from halftime.sources.tables import DELIVERIES_SCHEMA, MATCHES_SCHEMA


def nulled_counts(df: DataFrame, table: str) -> DataFrame:
    """Per text column, how many values are missing tokens (one pass, one row
    per column)."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    counts = df.agg(*[F.count_if(F.col(c).isin(*MISSING_TOKENS)).alias(c) for c in text])
    pairs = ", ".join(f"'{c}', `{c}`" for c in text)
    return counts.selectExpr(f"stack({len(text)}, {pairs}) AS (column, nulled)").select(
        F.lit(table).alias("table"), "column", F.col("nulled").cast("bigint")
    )


def na_normalise(matches: DataFrame, deliveries: DataFrame):
    """Both tables with missing tokens nulled, plus the per-column report.

    Returns ``(matches, deliveries, report)``.
    """
    report = nulled_counts(matches, "matches").unionByName(nulled_counts(deliveries, "deliveries"))
    return normalise_text_columns(matches), normalise_text_columns(deliveries), report


NA_NORMALISE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS \"table\", '{f.name}' AS \"column\", "
    f"CAST(count(*) FILTER (WHERE \"{f.name}\" IN {TOKENS}) AS BIGINT) AS nulled FROM {table}"
    for table, schema in (("matches", MATCHES_SCHEMA), ("deliveries", DELIVERIES_SCHEMA))
    for f in schema.fields
    if f.dataType.simpleString() == "string"
)


def resolved_matches(matches_norm: DataFrame) -> DataFrame:
    """Matches with a result (winner not null after token nulling)."""
    return matches_norm.filter(F.col("winner").isNotNull())


def drop_unresolved(matches_norm: DataFrame) -> DataFrame:
    return resolved_matches(matches_norm).select("id", "season", "team1", "team2", "winner", "venue", "toss_winner")


DROP_UNRESOLVED_SQL = f"""WITH {NM}
SELECT id, season, team1, team2, winner, venue, toss_winner FROM nm WHERE winner IS NOT NULL"""


def with_season_year(matches: DataFrame, name: str = "season_year") -> DataFrame:
    """Add the integer season year; a season without four digits fails the job."""
    return matches.withColumn(name, season_year(F.col("season")))


def season_parse(matches_norm: DataFrame) -> DataFrame:
    return with_season_year(matches_norm).select("id", "season", "season_year")


SEASON_PARSE_SQL = f"""WITH {NM}
SELECT id, season, CAST(regexp_extract(season, '([0-9]{{4}})', 1) AS INTEGER) AS season_year FROM nm"""


def first_innings(deliveries_norm: DataFrame) -> DataFrame:
    return deliveries_norm.filter(F.col("inning") == 1)


FIRST_INNINGS_SQL = f"WITH {ND} SELECT * FROM nd WHERE inning = 1"


def legal_deliveries(first: DataFrame) -> DataFrame:
    return first.filter(legal_ball(F.col("extras_type"))).select(
        "match_id", "over", "ball", "batter", "bowler", "total_runs", "extras_type"
    )


LEGAL_DELIVERIES_SQL = f"""WITH {ND}, {FI}
SELECT match_id, "over", ball, batter, bowler, total_runs, extras_type FROM fi WHERE {LEGAL}"""


"""Match-level context: current season, recency weight, running match number,
season size, stage flags, home advantage, label and toss feature.

Inputs are resolved matches with an integer ``season`` (see
:func:`resolved_with_year`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halftime.config import RECENT_WINDOW
from halftime.functions.columns import season_year
from halftime.operators.numbering import number_within_groups
from halftime.operators.sqlparts import NM, RM


def resolved_with_year(matches_norm: DataFrame) -> DataFrame:
    """Resolved matches with ``season`` replaced by its integer year."""
    return matches_norm.filter(F.col("winner").isNotNull()).withColumn("season", season_year(F.col("season")))


def current_season(resolved: DataFrame) -> DataFrame:
    """One row: the latest season, the resolved-match count and the matches of
    the latest season. Two partial aggregations, no global sort."""
    per_season = resolved.groupBy("season").agg(F.count(F.lit(1)).alias("n"))
    return per_season.agg(
        F.max("season").alias("current_season"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("resolved_matches"),
        F.coalesce(F.max_by("n", "season"), F.lit(0)).cast("bigint").alias("matches_in_current"),
    )


CURRENT_SEASON_SQL = f"""WITH {NM}, {RM}
SELECT max(season_year) AS current_season, CAST(count(*) AS BIGINT) AS resolved_matches,
  CAST(count(*) FILTER (WHERE season_year = (SELECT max(season_year) FROM rm)) AS BIGINT) AS matches_in_current
FROM rm"""


def with_current_season(df: DataFrame, current: DataFrame) -> DataFrame:
    """Attach the current season to every row (a scalar subquery over the
    one-row ``current``)."""
    return df.withColumn("current_season", current.select("current_season").scalar())


def weight_expr(season, current) -> F.Column:
    return (
        F.when(season == current, F.lit(3))
        .when((season > current - RECENT_WINDOW) & (season < current), F.lit(2))
        .otherwise(F.lit(1))
    )


def season_weight(resolved: DataFrame) -> DataFrame:
    cur = current_season(resolved)
    return with_current_season(resolved.select("id", "season"), cur).select(
        "id", "season", weight_expr(F.col("season"), F.col("current_season")).alias("season_weight")
    )


SEASON_WEIGHT_SQL = f"""WITH {NM}, {RM}, c AS (SELECT max(season_year) AS cur FROM rm)
SELECT id, season_year AS season,
  CASE WHEN season_year = cur THEN 3 WHEN season_year > cur - {RECENT_WINDOW} AND season_year < cur THEN 2 ELSE 1 END
    AS season_weight
FROM rm, c"""


def match_number(resolved: DataFrame) -> DataFrame:
    """1 + resolved matches of the same season with a smaller id."""
    numbered = number_within_groups(resolved.select("id", "season"), ["season"], ["id"], "match_number")
    return numbered.select("id", "season", "match_number")


MATCH_NUMBER_SQL = f"""WITH {NM}, {RM}
SELECT id, season_year AS season, CAST(row_number() OVER (PARTITION BY season_year ORDER BY id) AS INTEGER)
  AS match_number FROM rm"""


def season_sizes(resolved: DataFrame) -> DataFrame:
    return resolved.groupBy("season").agg(F.count(F.lit(1)).alias("total_matches_in_season"))


def season_size(resolved: DataFrame) -> DataFrame:
    return resolved.select("id", "season").join(season_sizes(resolved), "season").select(
        "id", "season", "total_matches_in_season"
    )


SEASON_SIZE_SQL = f"""WITH {NM}, {RM}
SELECT id, season_year AS season, CAST(count(*) OVER (PARTITION BY season_year) AS BIGINT)
  AS total_matches_in_season FROM rm"""


def stage_flags(m, n) -> dict:
    """is_after_half (real division), is_playoff (last four), is_final (last)."""
    return {
        "is_after_half": (m > n / F.lit(2.0)).cast("int"),
        "is_playoff": m >= n - 3,
        "is_final": m == n,
    }


def match_stage(resolved: DataFrame) -> DataFrame:
    numbered = match_number(resolved).join(season_sizes(resolved), "season")
    flags = stage_flags(F.col("match_number"), F.col("total_matches_in_season"))
    return numbered.select("id", *[v.alias(k) for k, v in flags.items()])


MATCH_STAGE_SQL = f"""WITH {NM}, {RM},
s AS (SELECT id, row_number() OVER (PARTITION BY season_year ORDER BY id) AS m,
  count(*) OVER (PARTITION BY season_year) AS n FROM rm)
SELECT id, CAST(m > n / 2.0e0 AS INTEGER) AS is_after_half, m >= n - 3 AS is_playoff, m = n AS is_final FROM s"""


def home_flag(matches: DataFrame, home_grounds: DataFrame) -> DataFrame:
    """Add ``team1_home``: 1 when (team1, venue) is a listed home ground, exactly."""
    grounds = home_grounds.select(F.col("team").alias("_team"), F.col("venue").alias("_venue")).distinct()
    grounds = grounds.withColumn("_home", F.lit(1))
    joined = matches.join(
        grounds,
        (matches["team1"] == grounds["_team"]) & (matches["venue"] == grounds["_venue"]),
        "left",
    )
    return joined.withColumn("team1_home", F.coalesce(F.col("_home"), F.lit(0))).drop("_team", "_venue", "_home")


def home_advantage(resolved: DataFrame, home_grounds: DataFrame) -> DataFrame:
    return home_flag(resolved.select("id", "team1", "venue"), home_grounds).select("id", "team1_home")


HOME_ADVANTAGE_SQL = f"""WITH {NM}, hg AS (SELECT DISTINCT team, venue FROM home_grounds)
SELECT id, CAST(EXISTS (SELECT 1 FROM hg WHERE hg.team = nm.team1 AND hg.venue = nm.venue) AS INTEGER) AS team1_home
FROM nm WHERE winner IS NOT NULL"""


def target_expr() -> F.Column:
    """team1_win: 1 when the winner equals team1 exactly."""
    return F.coalesce(F.col("winner") == F.col("team1"), F.lit(False)).cast("int")


def target_label(resolved: DataFrame) -> DataFrame:
    return resolved.select("id", target_expr().alias("team1_win"))


TARGET_LABEL_SQL = f"""WITH {NM}
SELECT id, CAST(coalesce(winner = team1, false) AS INTEGER) AS team1_win FROM nm WHERE winner IS NOT NULL"""


def toss_expr() -> F.Column:
    """1 for exactly 'field', 0 for anything else (bat, null, other spellings)."""
    return F.coalesce(F.col("toss_decision") == "field", F.lit(False)).cast("int")


def toss_decision_bin(resolved: DataFrame) -> DataFrame:
    return resolved.select("id", "toss_decision", toss_expr().alias("toss_decision_bin"))


TOSS_DECISION_BIN_SQL = f"""WITH {NM}
SELECT id, toss_decision, CAST(coalesce(toss_decision = 'field', false) AS INTEGER) AS toss_decision_bin
FROM nm WHERE winner IS NOT NULL"""

"""First-innings statistics: ball counts, innings summary, batting and bowling
lines, best figures and team pressure counts.

Every operator aggregates before it joins, so the ball table crosses the
network only as map-side partial aggregates, and a single busy match or team
never concentrates raw balls in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halftime.functions.columns import economy, legal_ball
from halftime.operators.sqlparts import FI, LEGAL, ND, NM

def _count_balls(pred) -> F.Column:
    """Rows with a non-null ball number that satisfy ``pred``."""
    return F.count(F.when(pred, F.col("ball")))


def ball_counts(first: DataFrame) -> DataFrame:
    et = F.col("extras_type")
    return (
        first.filter(F.col("match_id").isNotNull())
        .groupBy("match_id")
        .agg(
            _count_balls(legal_ball(et)).alias("balls"),
            _count_balls(et == "wides").alias("total_wides"),
            _count_balls(et == "noballs").alias("total_noballs"),
        )
    )


_COUNTS_SQL = f"""CAST(count(ball) FILTER (WHERE {LEGAL}) AS BIGINT) AS balls,
  CAST(count(ball) FILTER (WHERE extras_type = 'wides') AS BIGINT) AS total_wides,
  CAST(count(ball) FILTER (WHERE extras_type = 'noballs') AS BIGINT) AS total_noballs"""

BALL_COUNTS_SQL = f"""WITH {ND}, {FI}
SELECT match_id, {_COUNTS_SQL}
FROM fi WHERE match_id IS NOT NULL GROUP BY match_id"""


def innings_summary(first: DataFrame) -> DataFrame:
    et = F.col("extras_type")
    return (
        first.filter(F.col("match_id").isNotNull())
        .groupBy("match_id")
        .agg(
            F.coalesce(F.sum("total_runs"), F.lit(0)).cast("bigint").alias("total_runs"),
            F.count("player_dismissed").alias("wickets"),
            _count_balls(legal_ball(et)).alias("balls"),
            _count_balls(et == "wides").alias("total_wides"),
            _count_balls(et == "noballs").alias("total_noballs"),
        )
    )


INNINGS_SUMMARY_SQL = f"""WITH {ND}, {FI}
SELECT match_id, CAST(coalesce(sum(total_runs), 0) AS BIGINT) AS total_runs,
  CAST(count(player_dismissed) AS BIGINT) AS wickets, {_COUNTS_SQL}
FROM fi WHERE match_id IS NOT NULL GROUP BY match_id"""


def batter_lines(first: DataFrame) -> DataFrame:
    br = F.col("batsman_runs")
    return (
        first.filter(F.col("match_id").isNotNull() & F.col("batting_team").isNotNull() & F.col("batter").isNotNull())
        .groupBy("match_id", "batting_team", "batter")
        .agg(
            F.coalesce(F.sum(br), F.lit(0)).cast("bigint").alias("runs"),
            F.count_if(br == 4).alias("fours"),
            F.count_if(br == 6).alias("sixes"),
        )
    )


_BATTER_LINES_CTE = f"""{ND}, {FI},
bl AS (SELECT match_id, batting_team, batter, CAST(coalesce(sum(batsman_runs), 0) AS BIGINT) AS runs,
  CAST(count(*) FILTER (WHERE batsman_runs = 4) AS BIGINT) AS fours,
  CAST(count(*) FILTER (WHERE batsman_runs = 6) AS BIGINT) AS sixes
  FROM fi WHERE match_id IS NOT NULL AND batting_team IS NOT NULL AND batter IS NOT NULL
  GROUP BY match_id, batting_team, batter),
bm AS (SELECT *, CAST(runs >= 100 AS INTEGER) AS century, CAST(runs >= 50 AND runs < 100 AS INTEGER) AS half_century FROM bl)"""

BATTER_LINES_SQL = f"WITH {_BATTER_LINES_CTE} SELECT match_id, batting_team, batter, runs, fours, sixes FROM bl"


def batter_milestones(lines: DataFrame) -> DataFrame:
    runs = F.col("runs")
    return lines.withColumns(
        {
            "century": (runs >= 100).cast("int"),
            "half_century": ((runs >= 50) & (runs < 100)).cast("int"),
        }
    )


BATTER_MILESTONES_SQL = (
    f"WITH {_BATTER_LINES_CTE} SELECT match_id, batting_team, batter, runs, century, half_century FROM bm"
)


def bowler_lines(first: DataFrame) -> DataFrame:
    tr = F.col("total_runs")
    return (
        first.filter(F.col("match_id").isNotNull() & F.col("bowling_team").isNotNull() & F.col("bowler").isNotNull())
        .groupBy("match_id", "bowling_team", "bowler")
        .agg(
            F.count("player_dismissed").alias("wickets"),
            F.count_if(tr == 0).alias("dot_balls"),
            F.coalesce(F.sum(tr), F.lit(0)).cast("bigint").alias("runs"),
            F.count(F.col("ball")).alias("balls"),
        )
    )


_ECONOMY_SQL = (
    "CASE WHEN balls = 0 THEN (CASE WHEN runs > 0 THEN CAST('inf' AS DOUBLE) ELSE CAST('nan' AS DOUBLE) END) "
    "ELSE runs / (balls / 6.0e0) END"
)
_BOWLER_LINES_CTE = f"""{ND}, {FI},
wl AS (SELECT match_id, bowling_team, bowler, CAST(count(player_dismissed) AS BIGINT) AS wickets,
  CAST(count(*) FILTER (WHERE total_runs = 0) AS BIGINT) AS dot_balls,
  CAST(coalesce(sum(total_runs), 0) AS BIGINT) AS runs, CAST(count(ball) AS BIGINT) AS balls
  FROM fi WHERE match_id IS NOT NULL AND bowling_team IS NOT NULL AND bowler IS NOT NULL
  GROUP BY match_id, bowling_team, bowler),
we AS (SELECT *, {_ECONOMY_SQL} AS economy FROM wl)"""

BOWLER_LINES_SQL = (
    f"WITH {_BOWLER_LINES_CTE} SELECT match_id, bowling_team, bowler, wickets, dot_balls, runs, balls FROM wl"
)


def bowler_economy(lines: DataFrame) -> DataFrame:
    """Bowling lines with economy = runs / (balls / 6)."""
    return lines.withColumn("economy", economy(F.col("runs"), F.col("balls")))


BOWLER_ECONOMY_SQL = f"WITH {_BOWLER_LINES_CTE} SELECT match_id, bowling_team, bowler, runs, balls, economy FROM we"


def min_ignoring_nan(c) -> F.Column:
    """Minimum that skips NaN; null when every value is NaN."""
    return F.min(F.when(~F.isnan(c), c))


def best_batter(milestones: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per resolved match, the best batting figures of team1 (each maximum on its own)."""
    sides = resolved.select(F.col("id").alias("match_id"), F.col("team1").alias("batting_team"))
    return (
        milestones.join(sides, ["match_id", "batting_team"], "inner")
        .groupBy("match_id")
        .agg(
            F.max("runs").alias("best_bat_runs"),
            F.max("fours").alias("max_fours"),
            F.max("sixes").alias("max_sixes"),
            F.max("century").alias("century_hit"),
            F.max("half_century").alias("half_century_hit"),
        )
    )


BEST_BATTER_SQL = f"""WITH {NM}, {_BATTER_LINES_CTE}
SELECT bm.match_id, max(runs) AS best_bat_runs, max(fours) AS max_fours, max(sixes) AS max_sixes,
  max(century) AS century_hit, max(half_century) AS half_century_hit
FROM bm JOIN nm ON nm.id = bm.match_id AND nm.team1 = bm.batting_team
WHERE nm.winner IS NOT NULL GROUP BY bm.match_id"""


def best_bowler(economy_lines: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per resolved match, the best bowling figures of team2 (each extreme on its own)."""
    sides = resolved.select(F.col("id").alias("match_id"), F.col("team2").alias("bowling_team"))
    return (
        economy_lines.join(sides, ["match_id", "bowling_team"], "inner")
        .groupBy("match_id")
        .agg(
            F.max("wickets").alias("best_bowl_wkts"),
            F.max("dot_balls").alias("best_dot_balls"),
            min_ignoring_nan(F.col("economy")).alias("best_economy"),
        )
    )


BEST_BOWLER_SQL = f"""WITH {NM}, {_BOWLER_LINES_CTE}
SELECT we.match_id, max(wickets) AS best_bowl_wkts, max(dot_balls) AS best_dot_balls,
  min(economy) FILTER (WHERE NOT isnan(economy)) AS best_economy
FROM we JOIN nm ON nm.id = we.match_id AND nm.team2 = we.bowling_team
WHERE nm.winner IS NOT NULL GROUP BY we.match_id"""


def team_boundaries(first: DataFrame, resolved: DataFrame) -> DataFrame:
    """Fours and sixes of team1 in the first innings, per resolved match."""
    br = F.col("batsman_runs")
    per_side = (
        first.filter(F.col("match_id").isNotNull() & F.col("batting_team").isNotNull())
        .groupBy("match_id", "batting_team")
        .agg(F.count_if(br == 4).alias("total_fours"), F.count_if(br == 6).alias("total_sixes"))
    )
    sides = resolved.select(F.col("id").alias("match_id"), F.col("team1").alias("batting_team"))
    return per_side.join(sides, ["match_id", "batting_team"], "inner").select(
        "match_id", "total_fours", "total_sixes"
    )


TEAM_BOUNDARIES_SQL = f"""WITH {NM}, {ND}, {FI}
SELECT fi.match_id, CAST(count(*) FILTER (WHERE batsman_runs = 4) AS BIGINT) AS total_fours,
  CAST(count(*) FILTER (WHERE batsman_runs = 6) AS BIGINT) AS total_sixes
FROM fi JOIN nm ON nm.id = fi.match_id AND nm.team1 = fi.batting_team
WHERE nm.winner IS NOT NULL GROUP BY fi.match_id"""


def team_dot_balls(first: DataFrame, resolved: DataFrame) -> DataFrame:
    """Dot balls bowled by team2 in the first innings, per resolved match."""
    per_side = (
        first.filter(F.col("match_id").isNotNull() & F.col("bowling_team").isNotNull())
        .groupBy("match_id", "bowling_team")
        .agg(F.count_if(F.col("total_runs") == 0).alias("total_dot_balls"))
    )
    sides = resolved.select(F.col("id").alias("match_id"), F.col("team2").alias("bowling_team"))
    return per_side.join(sides, ["match_id", "bowling_team"], "inner").select("match_id", "total_dot_balls")


TEAM_DOT_BALLS_SQL = f"""WITH {NM}, {ND}, {FI}
SELECT fi.match_id, CAST(count(*) FILTER (WHERE total_runs = 0) AS BIGINT) AS total_dot_balls
FROM fi JOIN nm ON nm.id = fi.match_id AND nm.team2 = fi.bowling_team
WHERE nm.winner IS NOT NULL GROUP BY fi.match_id"""

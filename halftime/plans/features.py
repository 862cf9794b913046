"""The match-level feature table: 27 half-time features plus the label, one
row per resolved match.

Physical design (see ``explain``):

1. The ball table is read once, first-innings balls only (the filter and the
   ten needed columns reach the Parquet scan), and folded into *cells*, one
   row per (match, batting side, bowling side, batter, bowler), with additive
   measures. Map-side partial aggregation shrinks the data before the first
   shuffle, and a hot match or team is pre-aggregated in every map task.
2. Cells are joined to the resolved matches on the match id (unresolved and
   unknown matches drop out here). Everything after this point is keyed by
   the match id, so the innings summary, the team pressure counts and the
   two-level best-batter / best-bowler roll-ups reuse the one exchange.
3. The match side (names to ids, home flag, season number and size, current
   season) is built from the much smaller match table; the per-season
   numbering is range-partitioned so that a large season is split across
   tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halftime.config import FEATURES, LABEL
from halftime.functions.columns import economy, fail_rows, legal_ball, normalise_text_columns
from halftime.operators.context import (
    current_season,
    home_flag,
    match_number,
    resolved_with_year,
    season_sizes,
    stage_flags,
    target_expr,
    toss_expr,
    weight_expr,
)
from halftime.operators.encode import encode_team_columns, encode_venue_column, of_kind, vocabularies
from halftime.operators.innings import min_ignoring_nan
from halftime.operators.sqlparts import FI, LEGAL, ND, NM, RM

FEATURE_COLUMNS = ("id",) + FEATURES + (LABEL,)

_DELIVERY_COLUMNS = (
    "match_id",
    "inning",
    "batting_team",
    "bowling_team",
    "batter",
    "bowler",
    "ball",
    "batsman_runs",
    "total_runs",
    "extras_type",
    "player_dismissed",
)

# Statistic columns filled with 0 when a match has no contributing ball.
STATISTIC_TYPES = {
    "total_runs": "bigint",
    "balls": "bigint",
    "wickets": "bigint",
    "total_wides": "bigint",
    "total_noballs": "bigint",
    "best_bat_runs": "bigint",
    "max_fours": "bigint",
    "max_sixes": "bigint",
    "century_hit": "int",
    "half_century_hit": "int",
    "best_bowl_wkts": "bigint",
    "best_dot_balls": "bigint",
    "best_economy": "double",
    "total_fours": "bigint",
    "total_sixes": "bigint",
    "total_dot_balls": "bigint",
}


def delivery_cells(deliveries: DataFrame) -> DataFrame:
    """First-innings balls folded to one row per (match, sides, batter, bowler)."""
    d = normalise_text_columns(deliveries.select(*_DELIVERY_COLUMNS), ["batting_team", "bowling_team", "batter", "bowler", "extras_type", "player_dismissed"])
    d = d.filter((F.col("inning") == 1) & F.col("match_id").isNotNull())
    br, tr, et, ball = F.col("batsman_runs"), F.col("total_runs"), F.col("extras_type"), F.col("ball")
    return d.groupBy("match_id", "batting_team", "bowling_team", "batter", "bowler").agg(
        F.sum(tr).alias("runs"),
        F.sum(br).alias("bat_runs"),
        F.count_if(br == 4).alias("fours"),
        F.count_if(br == 6).alias("sixes"),
        F.count_if(tr == 0).alias("dots"),
        F.count("player_dismissed").alias("wkts"),
        F.count(ball).alias("balls_all"),
        F.count(F.when(legal_ball(et), ball)).alias("legal"),
        F.count(F.when(et == "wides", ball)).alias("wides"),
        F.count(F.when(et == "noballs", ball)).alias("noballs"),
    )


def innings_statistics(cells: DataFrame, sides: DataFrame) -> DataFrame:
    """Per resolved match: summary, team pressure and best-player figures.

    ``sides`` holds ``id, team1, team2`` of the resolved matches.

    The cells are read once. One aggregation with three grouping sets builds
    the match totals (by id), the team1 batting lines (by id and batter, only
    balls where team1 batted) and the team2 bowling lines (by id and bowler,
    only balls where team2 bowled); a second aggregation by id folds the lines
    into their maxima and minimum. Separate branches per roll-up would each
    scan and shuffle the ball cells again, since each prunes other columns.
    """
    j = cells.join(sides, cells["match_id"] == sides["id"], "inner").drop("match_id")
    t1_bat = F.col("batting_team") == F.col("team1")
    t2_bowl = F.col("bowling_team") == F.col("team2")
    keyed = j.select(
        "id",
        F.when(t1_bat, F.col("batter")).alias("bat_key"),
        F.when(t2_bowl, F.col("bowler")).alias("bowl_key"),
        "runs",
        "bat_runs",
        "fours",
        "sixes",
        "dots",
        "wkts",
        "balls_all",
        "legal",
        "wides",
        "noballs",
        F.when(t1_bat, F.col("fours")).alias("t1_fours"),
        F.when(t1_bat, F.col("sixes")).alias("t1_sixes"),
        F.when(t2_bowl, F.col("dots")).alias("t2_dots"),
    )
    sets = [[F.col("id")], [F.col("id"), F.col("bat_key")], [F.col("id"), F.col("bowl_key")]]
    measures = ["runs", "bat_runs", "fours", "sixes", "dots", "wkts", "balls_all", "legal", "wides", "noballs", "t1_fours", "t1_sixes", "t2_dots"]
    lines = keyed.groupingSets(sets, "id", "bat_key", "bowl_key").agg(
        F.grouping("bat_key").alias("_no_bat"),
        F.grouping("bowl_key").alias("_no_bowl"),
        *[F.sum(c).alias(c) for c in measures],
    )
    is_match = (F.col("_no_bat") == 1) & (F.col("_no_bowl") == 1)
    is_bat = (F.col("_no_bat") == 0) & F.col("bat_key").isNotNull()
    is_bowl = (F.col("_no_bowl") == 0) & F.col("bowl_key").isNotNull()

    def of_match(c):
        return F.max(F.when(is_match, c))

    bat_runs = F.coalesce(F.col("bat_runs"), F.lit(0))
    bowl_runs = F.coalesce(F.col("runs"), F.lit(0))
    return lines.groupBy("id").agg(
        of_match(F.coalesce(F.col("runs"), F.lit(0))).alias("total_runs"),
        of_match(F.col("legal")).alias("balls"),
        of_match(F.col("wkts")).alias("wickets"),
        of_match(F.col("wides")).alias("total_wides"),
        of_match(F.col("noballs")).alias("total_noballs"),
        of_match(F.col("t1_fours")).alias("total_fours"),
        of_match(F.col("t1_sixes")).alias("total_sixes"),
        of_match(F.col("t2_dots")).alias("total_dot_balls"),
        F.max(F.when(is_bat, bat_runs)).alias("best_bat_runs"),
        F.max(F.when(is_bat, F.col("fours"))).alias("max_fours"),
        F.max(F.when(is_bat, F.col("sixes"))).alias("max_sixes"),
        F.max(F.when(is_bat, (bat_runs >= 100).cast("int"))).alias("century_hit"),
        F.max(F.when(is_bat, ((bat_runs >= 50) & (bat_runs < 100)).cast("int"))).alias("half_century_hit"),
        F.max(F.when(is_bowl, F.col("wkts"))).alias("best_bowl_wkts"),
        F.max(F.when(is_bowl, F.col("dots"))).alias("best_dot_balls"),
        min_ignoring_nan(F.when(is_bowl, economy(bowl_runs, F.col("balls_all")))).alias("best_economy"),
    )


def checked_resolved(matches: DataFrame) -> DataFrame:
    """Resolved matches (integer season); a null side, toss winner or venue stops the job."""
    resolved = resolved_with_year(normalise_text_columns(matches)).select(
        "id", "season", "team1", "team2", "toss_winner", "venue", "winner", "toss_decision"
    )
    return fail_rows(
        resolved,
        [(F.col(c).isNull(), f"resolved match without {c}") for c in ("team1", "team2", "toss_winner", "venue")],
    )


def match_side(resolved: DataFrame, home_grounds: DataFrame) -> DataFrame:
    """Resolved matches with ids, toss bin, home flag, stage, weight and label."""
    vocabs = vocabularies(resolved)
    teams, venues = of_kind(vocabs, "team"), of_kind(vocabs, "venue")
    base = encode_venue_column(encode_team_columns(resolved, teams), venues)
    base = home_flag(base, home_grounds)
    numbers = match_number(resolved).select("id", "match_number")
    cur = current_season(resolved).select("current_season").scalar()
    base = base.join(numbers, "id").join(season_sizes(resolved), "season").withColumn("current_season", cur)
    flags = stage_flags(F.col("match_number"), F.col("total_matches_in_season"))
    return base.select(
        "id",
        "season",
        "team1",
        "team2",
        "team1_id",
        "team2_id",
        "venue_id",
        "toss_winner_id",
        toss_expr().alias("toss_decision_bin"),
        "team1_home",
        *[v.alias(k) for k, v in flags.items()],
        weight_expr(F.col("season"), F.col("current_season")).alias("season_weight"),
        target_expr().alias(LABEL),
    )


def assemble_features(side: DataFrame, stats: DataFrame, columns: tuple = FEATURE_COLUMNS) -> DataFrame:
    """Match side joined to the innings statistics; a match without a
    contributing ball gets 0 in every statistic."""
    table = side.join(stats, "id", "left")
    filled = {name: F.coalesce(F.col(name), F.lit(0)).cast(t) for name, t in STATISTIC_TYPES.items()}
    return table.withColumns(filled).select(*columns)


def match_feature_table(matches: DataFrame, deliveries: DataFrame, home_grounds: DataFrame) -> DataFrame:
    """One row per resolved match: id, the 27 features in order, and team1_win."""
    resolved = checked_resolved(matches)
    side = match_side(resolved, home_grounds)
    stats = innings_statistics(delivery_cells(deliveries), resolved.select("id", "team1", "team2"))
    return assemble_features(side, stats)


# Statistics of the first-innings balls "fi" of the resolved matches "rm".
INNINGS_STATISTICS_SQL = f"""sm AS (SELECT match_id, sum(total_runs) AS total_runs, count(player_dismissed) AS wickets,
  count(ball) FILTER (WHERE {LEGAL}) AS balls,
  count(ball) FILTER (WHERE extras_type = 'wides') AS total_wides,
  count(ball) FILTER (WHERE extras_type = 'noballs') AS total_noballs
  FROM fi WHERE match_id IS NOT NULL GROUP BY match_id),
bl AS (SELECT match_id, batting_team, batter, coalesce(sum(batsman_runs), 0) AS runs,
  count(*) FILTER (WHERE batsman_runs = 4) AS fours, count(*) FILTER (WHERE batsman_runs = 6) AS sixes
  FROM fi WHERE match_id IS NOT NULL AND batting_team IS NOT NULL AND batter IS NOT NULL
  GROUP BY match_id, batting_team, batter),
bb AS (SELECT bl.match_id, max(runs) AS best_bat_runs, max(fours) AS max_fours, max(sixes) AS max_sixes,
  max(CAST(runs >= 100 AS INTEGER)) AS century_hit, max(CAST(runs >= 50 AND runs < 100 AS INTEGER)) AS half_century_hit
  FROM bl JOIN rm ON rm.id = bl.match_id AND rm.team1 = bl.batting_team GROUP BY bl.match_id),
wl AS (SELECT match_id, bowling_team, bowler, count(player_dismissed) AS wickets,
  count(*) FILTER (WHERE total_runs = 0) AS dot_balls, coalesce(sum(total_runs), 0) AS runs, count(ball) AS balls
  FROM fi WHERE match_id IS NOT NULL AND bowling_team IS NOT NULL AND bowler IS NOT NULL
  GROUP BY match_id, bowling_team, bowler),
we AS (SELECT *, CASE WHEN balls = 0 THEN (CASE WHEN runs > 0 THEN CAST('inf' AS DOUBLE) ELSE CAST('nan' AS DOUBLE) END)
  ELSE runs / (balls / 6.0e0) END AS economy FROM wl),
bw AS (SELECT we.match_id, max(wickets) AS best_bowl_wkts, max(dot_balls) AS best_dot_balls,
  min(economy) FILTER (WHERE NOT isnan(economy)) AS best_economy
  FROM we JOIN rm ON rm.id = we.match_id AND rm.team2 = we.bowling_team GROUP BY we.match_id),
tb AS (SELECT fi.match_id, count(*) FILTER (WHERE batsman_runs = 4) AS total_fours,
  count(*) FILTER (WHERE batsman_runs = 6) AS total_sixes
  FROM fi JOIN rm ON rm.id = fi.match_id AND rm.team1 = fi.batting_team GROUP BY fi.match_id),
td AS (SELECT fi.match_id, count(*) FILTER (WHERE total_runs = 0) AS total_dot_balls
  FROM fi JOIN rm ON rm.id = fi.match_id AND rm.team2 = fi.bowling_team GROUP BY fi.match_id)"""

MATCH_FEATURE_TABLE_SQL = f"""WITH {NM}, {ND}, {FI}, {RM},
names AS (SELECT team1 AS label FROM rm UNION SELECT team2 FROM rm UNION SELECT toss_winner FROM rm WHERE toss_winner IS NOT NULL),
tv AS (SELECT CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS id, label FROM names),
vv AS (SELECT CAST(row_number() OVER (ORDER BY venue) - 1 AS INTEGER) AS id, venue FROM (SELECT DISTINCT venue FROM rm)),
{INNINGS_STATISTICS_SQL},
hg AS (SELECT DISTINCT team, venue FROM home_grounds),
st AS (SELECT id, row_number() OVER (PARTITION BY season_year ORDER BY id) AS m,
  count(*) OVER (PARTITION BY season_year) AS n FROM rm),
c AS (SELECT max(season_year) AS cur FROM rm)
SELECT rm.id, rm.season_year AS season, a.id AS team1_id, b.id AS team2_id, vv.id AS venue_id, t.id AS toss_winner_id,
  CAST(coalesce(rm.toss_decision = 'field', false) AS INTEGER) AS toss_decision_bin,
  CAST(coalesce(sm.total_runs, 0) AS BIGINT) AS total_runs, CAST(coalesce(sm.balls, 0) AS BIGINT) AS balls,
  CAST(coalesce(sm.wickets, 0) AS BIGINT) AS wickets, CAST(coalesce(sm.total_wides, 0) AS BIGINT) AS total_wides,
  CAST(coalesce(sm.total_noballs, 0) AS BIGINT) AS total_noballs,
  CAST(coalesce(bb.best_bat_runs, 0) AS BIGINT) AS best_bat_runs, CAST(coalesce(bb.max_fours, 0) AS BIGINT) AS max_fours,
  CAST(coalesce(bb.max_sixes, 0) AS BIGINT) AS max_sixes, CAST(coalesce(bb.century_hit, 0) AS INTEGER) AS century_hit,
  CAST(coalesce(bb.half_century_hit, 0) AS INTEGER) AS half_century_hit,
  CAST(coalesce(bw.best_bowl_wkts, 0) AS BIGINT) AS best_bowl_wkts,
  CAST(coalesce(bw.best_dot_balls, 0) AS BIGINT) AS best_dot_balls,
  CAST(coalesce(bw.best_economy, 0) AS DOUBLE) AS best_economy,
  CAST(coalesce(tb.total_fours, 0) AS BIGINT) AS total_fours, CAST(coalesce(tb.total_sixes, 0) AS BIGINT) AS total_sixes,
  CAST(coalesce(td.total_dot_balls, 0) AS BIGINT) AS total_dot_balls,
  CAST(EXISTS (SELECT 1 FROM hg WHERE hg.team = rm.team1 AND hg.venue = rm.venue) AS INTEGER) AS team1_home,
  CAST(st.m > st.n / 2.0e0 AS INTEGER) AS is_after_half, st.m >= st.n - 3 AS is_playoff, st.m = st.n AS is_final,
  CASE WHEN rm.season_year = c.cur THEN 3 WHEN rm.season_year > c.cur - 2 AND rm.season_year < c.cur THEN 2 ELSE 1 END
    AS season_weight,
  CAST(coalesce(rm.winner = rm.team1, false) AS INTEGER) AS team1_win
FROM rm CROSS JOIN c
JOIN tv a ON a.label = rm.team1 JOIN tv b ON b.label = rm.team2 JOIN tv t ON t.label = rm.toss_winner
JOIN vv ON vv.venue = rm.venue JOIN st ON st.id = rm.id
LEFT JOIN sm ON sm.match_id = rm.id LEFT JOIN bb ON bb.match_id = rm.id LEFT JOIN bw ON bw.match_id = rm.id
LEFT JOIN tb ON tb.match_id = rm.id LEFT JOIN td ON td.match_id = rm.id"""


def season_partition(table: DataFrame) -> DataFrame:
    """'past' for seasons before the current (latest) one, 'current' for it."""
    cur = table.select(F.max("season")).scalar()
    return table.select("id", "season", F.when(F.col("season") < cur, "past").otherwise("current").alias("part"))


SEASON_PARTITION_SQL = f"""SELECT id, season, CASE WHEN season < max(season) OVER () THEN 'past' ELSE 'current' END AS part
FROM ({MATCH_FEATURE_TABLE_SQL}) f"""

SEASON_FEATURE_PROFILE_SQL = f"""SELECT season, CAST(count(*) AS BIGINT) AS matches, avg(team1_win) AS team1_win_rate,
  avg(total_runs) AS avg_total_runs, avg(wickets) AS avg_wickets, avg(balls) AS avg_balls,
  avg(best_bat_runs) AS avg_best_bat_runs, avg(best_bowl_wkts) AS avg_best_bowl_wkts, avg(team1_home) AS home_share,
  avg(toss_decision_bin) AS toss_field_share
FROM ({MATCH_FEATURE_TABLE_SQL}) f GROUP BY season"""

"""Checks of the match file against the ball feed that also mend it: results
worked out from the balls, and balls given back to the match they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halftime.operators.sqlparts import ND, NM


def result_audit(matches_norm: DataFrame, balls: DataFrame) -> DataFrame:
    """Winner and target of every match by its balls, next to those of the file.

    ``balls`` is the clean ball table. It is folded to one row per match,
    innings and side before matches are joined, so the join moves a few rows a
    match. An innings belongs to the side with the most balls in it.
    """
    sides = balls.where("inning in (1, 2)").groupBy("match_id", "inning", "batting_team")
    sides = sides.agg(F.sum("total_runs").alias("runs"), F.count("*").alias("balls"))
    ranked = F.struct((-F.col("balls")).alias("order"), F.col("batting_team").alias("team"))

    def of(inning: int) -> list:
        here = F.col("inning") == inning
        return [
            F.sum(F.when(here, F.col("runs"))).alias(f"total_{inning}"),
            F.min(F.when(here & F.col("batting_team").isNotNull(), ranked)).alias(f"side_{inning}"),
        ]

    innings = sides.groupBy(F.col("match_id").alias("_match")).agg(*of(1), *of(2))
    first, second, theirs, ours = F.col("total_1"), F.col("total_2"), F.col("file_winner"), F.col("ball_winner")
    found = matches_norm.join(innings, F.col("id") == F.col("_match"), "left").select(
        "id",
        first.alias("first_total"),
        second.alias("second_total"),
        F.when(first > second, F.col("side_1.team")).when(second > first, F.col("side_2.team")).alias("ball_winner"),
        F.col("winner").alias("file_winner"),
        (F.col("target_runs") - (first + 1)).cast("long").alias("target_gap"),
    )
    verdict = (
        F.when(ours.isNull() & theirs.isNull(), "neither")
        .when(ours.isNull(), "file_only")
        .when(theirs.isNull(), "balls_only")
        .when(ours == theirs, "agree")
        .otherwise("differ")
    )
    return found.select("id", "first_total", "second_total", "ball_winner", "file_winner", verdict.alias("verdict"), "target_gap")


RESULT_AUDIT_SQL = f"""WITH {NM}, {ND},
b AS (SELECT DISTINCT * FROM nd WHERE inning IN (1, 2) AND "over" BETWEEN 0 AND 19),
t AS (SELECT match_id, sum(total_runs) FILTER (WHERE inning = 1) AS one, sum(total_runs) FILTER (WHERE inning = 2) AS two
  FROM b GROUP BY match_id),
s AS (SELECT match_id, inning, batting_team,
  row_number() OVER (PARTITION BY match_id, inning ORDER BY count(*) DESC, batting_team) AS place
  FROM b WHERE batting_team IS NOT NULL GROUP BY match_id, inning, batting_team),
w AS (SELECT nm.id, one, two, nm.winner, target_runs, s.batting_team AS ball_winner
  FROM nm LEFT JOIN t ON t.match_id = nm.id
  LEFT JOIN s ON s.match_id = nm.id AND s.place = 1 AND s.inning = CASE WHEN one > two THEN 1 WHEN two > one THEN 2 END)
SELECT id, CAST(one AS BIGINT) AS first_total, CAST(two AS BIGINT) AS second_total, ball_winner, winner AS file_winner,
  CASE WHEN ball_winner = winner THEN 'agree' WHEN ball_winner <> winner THEN 'differ'
    WHEN winner IS NOT NULL THEN 'file_only' WHEN ball_winner IS NOT NULL THEN 'balls_only' ELSE 'neither' END AS verdict,
  CAST(target_runs - (one + 1) AS BIGINT) AS target_gap
FROM w"""


def orphan_fits(deliveries_norm: DataFrame, matches: DataFrame) -> DataFrame:
    """Every distinct ball of an unknown match with ``fits``, the number of
    matches that lack it, and ``new_match_id``, the only one of them.

    A match lacks a ball if both sides agree, the feed sent the ball on the day
    of the match or the day after, and no ball of the match has its place. The
    feed is looked up for the few candidate matches only.
    """
    columns = deliveries_norm.columns
    known = matches.select(F.col("id").alias("match_id"))
    orphans = deliveries_norm.join(known, "match_id", "left_anti").distinct()
    days = F.explode(F.array("match_date", F.date_add("match_date", 1))).alias("_day")
    games = matches.select("id", "team1", "team2", days)
    games = games.select(F.col("id").alias("_fit"), "_day", F.inline(F.expr("array(struct(team1 AS _bat, team2 AS _bowl), struct(team2 AS _bat, team1 AS _bowl))")))
    same = (F.col("bowling_team") == F.col("_bowl")) & (F.to_date("feed_ts") == F.col("_day"))
    same &= F.col("ball").isNotNull() & F.coalesce(F.col("batting_team") == F.col("_bat"), F.lit(True))
    met = orphans.join(games, same, "left")

    place = ["inning", "over", "ball"]
    wanted = met.select(F.col("_fit").alias("match_id")).distinct()
    taken = deliveries_norm.join(wanted, "match_id", "left_semi").select(F.col("match_id").alias("_fit"), *place).distinct()
    met = met.join(taken.withColumn("_taken", F.lit(True)), ["_fit", *place], "left")
    free = F.when(F.col("_taken").isNull(), F.col("_fit"))
    fits = met.groupBy(*columns).agg(F.count(free).alias("fits"), F.min(free).alias("_only"))
    return fits.select(*columns, "fits", F.when(F.col("fits") == 1, F.col("_only")).alias("new_match_id"))


def repaired_balls(deliveries_norm: DataFrame, matches: DataFrame, fits: DataFrame) -> DataFrame:
    """The ball table with new match ids in place. Balls of unknown matches
    appear once each, and keep their id where no single match lacks them."""
    known = deliveries_norm.join(matches.select(F.col("id").alias("match_id")), "match_id", "left_semi")
    moved = fits.withColumn("match_id", F.coalesce("new_match_id", "match_id"))
    return known.unionByName(moved.select(*known.columns))


ORPHAN_REPAIR_SQL = f"""WITH {NM}, {ND},
o AS (SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM nd WHERE match_id IS NULL OR match_id NOT IN (SELECT id FROM nm))),
f AS (SELECT o.n, nm.id FROM o JOIN nm ON o.bowling_team IN (team1, team2)
  AND (o.batting_team IS NULL OR (o.batting_team IN (team1, team2) AND o.batting_team <> o.bowling_team))
  AND CAST(o.feed_ts AS DATE) - match_date IN (0, 1)
  WHERE o.ball IS NOT NULL AND NOT EXISTS (SELECT 1 FROM nd
    WHERE nd.match_id = nm.id AND nd.inning = o.inning AND nd."over" = o."over" AND nd.ball = o.ball)),
c AS (SELECT n, count(*) AS fits, min(id) AS id FROM f GROUP BY n)
SELECT match_id, inning, "over", ball, batter, bowler, feed_ts, coalesce(fits, 0) AS fits,
  CASE WHEN fits = 1 THEN c.id END AS new_match_id
FROM o LEFT JOIN c ON c.n = o.n"""

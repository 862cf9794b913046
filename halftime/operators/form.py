"""Form of both sides before each match, and the register of ground names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halftime.operators.context import home_flag
from halftime.operators.sqlparts import NM, TOKENS


def _before(days: DataFrame, keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)


def team_form_features(resolved: DataFrame) -> DataFrame:
    """Earlier results of each side of each match, from earlier days only.

    Matches are first summed by team and day, so the running totals of a team
    go over its days, not over its matches. A match without a date has no
    earlier matches and is none itself.
    """
    side = F.explode(F.array(
        F.struct(F.lit(1).alias("side"), F.col("team1").alias("team"), F.col("team2").alias("opponent")),
        F.struct(F.lit(2).alias("side"), F.col("team2").alias("team"), F.col("team1").alias("opponent")),
    ))
    sides = resolved.select("id", "winner", F.col("match_date").alias("day"), side.alias("s")).select("id", "winner", "day", "s.*").where("team is not null")
    # A match whose two sides are equal counts once.
    single = sides.where("day is not null and (side = 1 or not team <=> opponent)").withColumn("won", (F.col("winner") == F.col("team")).cast("int"))

    latest = Window.partitionBy("team", "day").orderBy(F.col("id").desc())
    ranked = single.withColumn("nth", F.row_number().over(latest))
    days = ranked.groupBy("team", "day").agg(
        F.count("*").alias("matches"), F.sum("won").alias("wins"),
        F.array_sort(F.collect_list(F.when(F.col("nth") <= 5, F.struct("nth", "won")))).alias("last"),
    )
    before = _before(days, ["team"])
    five_days = Window.partitionBy("team").orderBy("day").rowsBetween(-5, -1)
    last_five = F.slice(F.flatten(F.reverse(F.collect_list("last").over(five_days))), 1, 5)
    form = days.select(
        "team", "day", F.sum("matches").over(before).alias("played"), F.sum("wins").over(before).alias("won"),
        F.aggregate(last_five, F.lit(0).cast("long"), lambda total, m: total + m["won"]).alias("last5_won"),
        F.date_diff("day", F.max("day").over(before)).alias("days_rest"),
    )
    pairs = single.where("opponent is not null").groupBy("team", "opponent", "day").agg(F.count("*").alias("matches"), F.sum("won").alias("wins"))
    before = _before(pairs, ["team", "opponent"])
    pairs = pairs.select("team", "opponent", "day", F.sum("matches").over(before).alias("meetings"), F.sum("wins").over(before).alias("meetings_won"))
    joined = sides.join(form, ["team", "day"], "left").join(pairs, ["team", "opponent", "day"], "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("played", "won", "last5_won", "meetings", "meetings_won")]
    return joined.select("id", "side", "team", "opponent", *counts, "days_rest")


TEAM_FORM_FEATURES_SQL = f"""WITH {NM}, r AS (SELECT * FROM nm WHERE winner IS NOT NULL),
s AS (SELECT id, 1 AS side, team1 AS team, team2 AS opponent, match_date AS d FROM r UNION ALL SELECT id, 2, team2, team1, match_date FROM r),
e AS (SELECT s.id, s.side, r.winner = s.team AS w, r.match_date AS d,
  coalesce((r.team1 = s.team AND r.team2 = s.opponent) OR (r.team2 = s.team AND r.team1 = s.opponent), false) AS met,
  row_number() OVER (PARTITION BY s.id, s.side ORDER BY r.match_date DESC, r.id DESC) AS n
  FROM s JOIN r ON r.match_date < s.d AND (r.team1 = s.team OR r.team2 = s.team))
SELECT s.id, s.side, s.team, s.opponent, count(e.id) AS played, count(*) FILTER (WHERE w) AS won,
  count(*) FILTER (WHERE w AND n <= 5) AS last5_won, count(*) FILTER (WHERE met) AS meetings,
  count(*) FILTER (WHERE met AND w) AS meetings_won, CAST(any_value(s.d) - max(e.d) AS INTEGER) AS days_rest
FROM s LEFT JOIN e ON e.id = s.id AND e.side = s.side WHERE s.team IS NOT NULL GROUP BY s.id, s.side, s.team, s.opponent"""


def ground_register(matches: DataFrame, home_grounds: DataFrame) -> DataFrame:
    """The ground of every venue name, and its home matches by exact name and by ground.

    A name belongs to the shortest name that it begins with, up to a space or
    comma. Each name looks up its own beginnings, so names are never compared
    pair by pair.
    """
    names = matches.select("venue").union(home_grounds.select("venue")).where("venue is not null").distinct()
    ends = F.filter(F.sequence(F.lit(1), F.length("venue")), lambda i: F.substring("venue", i, F.lit(1)).isin(" ", ","))
    beginnings = F.array_append(F.transform(ends, lambda i: F.substring("venue", F.lit(1), i - 1)), F.col("venue"))
    tried = names.select("venue", F.explode(F.array_distinct(beginnings)).alias("name"))
    known = tried.join(names.withColumnRenamed("venue", "name"), "name")
    grounds = known.groupBy("venue").agg(F.min_by("name", F.length("name")).alias("ground"))

    played = matches.where("winner is not null").groupBy("venue", "team1").agg(F.count("*").alias("n"))
    played = home_flag(played, home_grounds).join(grounds, "venue")
    homes = home_grounds.join(grounds, "venue").select(F.col("team").alias("team1"), "ground").distinct().withColumn("home", F.lit(1))
    counts = played.join(homes, ["team1", "ground"], "left").groupBy("venue").agg(
        F.sum("n").alias("matches"), F.sum(F.col("n") * F.col("team1_home")).alias("home_exact"), F.sum(F.when(F.col("home") == 1, F.col("n"))).alias("home_matches")
    )
    filled = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("matches", "home_exact", "home_matches")]
    return grounds.join(counts, "venue", "left").select("venue", "ground", *filled)


GROUND_REGISTER_SQL = f"""WITH {NM},
hg AS (SELECT DISTINCT team, venue FROM home_grounds WHERE venue NOT IN {TOKENS} AND team NOT IN {TOKENS}),
names AS (SELECT venue FROM nm WHERE venue IS NOT NULL UNION SELECT venue FROM home_grounds WHERE venue NOT IN {TOKENS}),
g AS (SELECT a.venue, arg_min(b.venue, length(b.venue)) AS ground FROM names a JOIN names b
  ON a.venue = b.venue OR starts_with(a.venue, b.venue || ' ') OR starts_with(a.venue, b.venue || ',') GROUP BY a.venue),
m AS (SELECT nm.venue, EXISTS (SELECT 1 FROM hg WHERE hg.team = nm.team1 AND hg.venue = nm.venue) AS exact,
  EXISTS (SELECT 1 FROM hg JOIN g h ON h.venue = hg.venue WHERE hg.team = nm.team1 AND h.ground = g.ground) AS home
  FROM nm JOIN g ON g.venue = nm.venue WHERE winner IS NOT NULL)
SELECT g.venue, g.ground, count(m.venue) AS matches, count(*) FILTER (WHERE exact) AS home_exact, count(*) FILTER (WHERE home) AS home_matches
FROM g LEFT JOIN m ON m.venue = g.venue GROUP BY g.venue, g.ground"""

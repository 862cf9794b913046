"""Data-quality checks on the raw match file and ball feed: repeated copies,
orphan balls, missing keys, late arrivals and inconsistent run totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halftime.functions.columns import normalise_text_columns, season_year
from halftime.operators.sqlparts import ND, NM


def _stack(counts: DataFrame, table: str, checks: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{c}', `{c}`" for c in checks)
    return counts.selectExpr(f"stack({len(checks)}, {pairs}) AS (check, count)").select(
        F.lit(table).alias("table"), "check", F.col("count").cast("bigint")
    )


def feed_quality_report(matches_norm: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Nine (table, check) counts; every check appears, 0 allowed.

    The ball feed is read once and shuffled once, by match, which keeps alike
    rows together and the shuffle small. Rows are grouped by the whole row, each
    distinct row keeps its copy count, and every ball-side check is a count
    weighted by it, after a join to the match arrival times. Copies are counted on the
    feed as sent: rows that name a missing value differently are no copies.
    """
    m_counts = matches_norm.agg(
        F.count_if(F.col("winner").isNull()).alias("unresolved"),
        F.count_if(F.col("ingested_at") >= F.date_add(F.col("match_date"), 2).cast("timestamp_ntz")).alias("late"),
        F.count_if(F.coalesce(~F.col("toss_decision").isin("bat", "field"), F.lit(True))).alias("bad_toss_decision"),
    )
    arrivals = matches_norm.select(F.col("id").alias("_id"), F.col("ingested_at").alias("_ingested"))
    rows = deliveries.repartition("match_id").groupBy(*deliveries.columns).agg(F.count(F.lit(1)).alias("_n"))
    rows = normalise_text_columns(rows, ["batting_team"])
    d = rows.join(arrivals, rows["match_id"] == arrivals["_id"], "left")
    n = F.col("_n")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    d_counts = d.agg(
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("repeat_copies"),
        weighted(F.col("_id").isNull()).alias("orphan"),
        weighted(F.col("ball").isNull()).alias("null_ball"),
        weighted(F.col("batting_team").isNull()).alias("null_batting_team"),
        weighted(F.col("_id").isNotNull() & (F.col("feed_ts") >= F.col("_ingested") + F.expr("INTERVAL 1 DAY"))).alias(
            "late_feed"
        ),
        weighted(F.col("total_runs") != F.col("batsman_runs") + F.col("extra_runs")).alias("runs_mismatch"),
    )
    return _stack(m_counts, "matches", ["unresolved", "late", "bad_toss_decision"]).unionByName(
        _stack(
            d_counts,
            "deliveries",
            ["repeat_copies", "orphan", "null_ball", "null_batting_team", "late_feed", "runs_mismatch"],
        )
    )


FEED_QUALITY_REPORT_SQL = f"""WITH {NM}, {ND},
j AS (SELECT nd.*, nm.id AS mid, nm.ingested_at AS ing FROM nd LEFT JOIN nm ON nm.id = nd.match_id)
SELECT 'matches' AS "table", 'unresolved' AS "check", CAST(count(*) FILTER (WHERE winner IS NULL) AS BIGINT) AS count FROM nm
UNION ALL SELECT 'matches', 'late', CAST(count(*) FILTER (WHERE ingested_at >= CAST(match_date AS TIMESTAMP) + INTERVAL 2 DAY) AS BIGINT) FROM nm
UNION ALL SELECT 'matches', 'bad_toss_decision',
  CAST(count(*) FILTER (WHERE toss_decision IS NULL OR toss_decision NOT IN ('bat', 'field')) AS BIGINT) FROM nm
UNION ALL SELECT 'deliveries', 'repeat_copies', CAST((SELECT count(*) FROM deliveries) - (SELECT count(*) FROM (SELECT DISTINCT * FROM deliveries)) AS BIGINT)
UNION ALL SELECT 'deliveries', 'orphan', CAST(count(*) FILTER (WHERE mid IS NULL) AS BIGINT) FROM j
UNION ALL SELECT 'deliveries', 'null_ball', CAST(count(*) FILTER (WHERE ball IS NULL) AS BIGINT) FROM j
UNION ALL SELECT 'deliveries', 'null_batting_team', CAST(count(*) FILTER (WHERE batting_team IS NULL) AS BIGINT) FROM j
UNION ALL SELECT 'deliveries', 'late_feed',
  CAST(count(*) FILTER (WHERE mid IS NOT NULL AND feed_ts >= ing + INTERVAL 1 DAY) AS BIGINT) FROM j
UNION ALL SELECT 'deliveries', 'runs_mismatch',
  CAST(count(*) FILTER (WHERE total_runs <> batsman_runs + extra_runs) AS BIGINT) FROM j"""


def orphan_deliveries(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Balls naming a match absent from the match file, per unknown id.

    Balls are pre-aggregated per (match, innings) before the anti join, so a
    flood of orphan rows for one id is collapsed map-side.
    """
    per_innings = deliveries.groupBy("match_id", "inning").agg(
        F.count(F.lit(1)).alias("rows"), F.min("feed_ts").alias("first"), F.max("feed_ts").alias("last")
    )
    orphans = per_innings.join(matches.select(F.col("id").alias("match_id")), "match_id", "left_anti")
    return orphans.filter(F.col("match_id").isNotNull()).groupBy("match_id").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.min("first").alias("first_feed_ts"),
        F.max("last").alias("last_feed_ts"),
        F.count("inning").alias("innings"),
    )


ORPHAN_DELIVERIES_SQL = """SELECT match_id, CAST(count(*) AS BIGINT) AS rows, min(feed_ts) AS first_feed_ts,
  max(feed_ts) AS last_feed_ts, CAST(count(DISTINCT inning) AS BIGINT) AS innings
FROM deliveries WHERE match_id IS NOT NULL AND match_id NOT IN (SELECT id FROM matches) GROUP BY match_id"""


def matches_without_balls(matches_norm: DataFrame, deliveries: DataFrame) -> DataFrame:
    with_balls = deliveries.select(F.col("match_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    missing = matches_norm.join(with_balls, "id", "left_anti")
    return missing.select(
        "id", season_year(F.col("season")).alias("season"), "match_date", F.col("winner").isNotNull().alias("resolved")
    )


MATCHES_WITHOUT_BALLS_SQL = f"""WITH {NM}
SELECT id, CAST(regexp_extract(season, '([0-9]{{4}})', 1) AS INTEGER) AS season, match_date, winner IS NOT NULL AS resolved
FROM nm WHERE id NOT IN (SELECT match_id FROM deliveries WHERE match_id IS NOT NULL)"""

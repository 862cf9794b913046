"""Physical-plan properties the jobs rely on at scale: filters and column
pruning reach the Parquet scan, and scalars are subqueries, not joins."""

from __future__ import annotations

import re

from halftime import jobs
from halftime.operators.quality import feed_quality_report
from halftime.plans.ingest import tag_deliveries
from halftime.sources.tables import read_table, table_path


def _plan(df) -> str:
    """The ``explain("formatted")`` text."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _scan_lines(plan: str, table: str) -> list[str]:
    """One text block per Parquet scan of ``table``."""
    blocks = plan.split("\n\n")
    return [b for b in blocks if "Scan parquet" in b and f"{table}.parquet" in b]


def test_feature_table_prunes_and_pushes_into_the_ball_scan(spark, sf001):
    plan = _plan(jobs.build_feature_table(spark, sf001))
    scans = _scan_lines(plan, "deliveries")
    assert scans, plan
    for line in scans:
        assert "EqualTo(inning,1)" in line, line
        schema = re.search(r"ReadSchema: struct<([^>]*)>", line).group(1)
        read = {f.split(":")[0] for f in schema.split(",")}
        assert read <= {
            "match_id", "inning", "batting_team", "bowling_team", "batter", "bowler",
            "ball", "batsman_runs", "total_runs", "extras_type", "player_dismissed",
        }
        assert "feed_ts" not in read and "fielder" not in read


def test_feature_table_has_no_cartesian_product(spark, sf001):
    plan = _plan(jobs.build_feature_table(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_season_split_uses_scalar_subqueries(spark, sf001):
    plan = _plan(jobs.season_split(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_feature_table_reads_the_ball_feed_once(spark, sf001):
    """One scan and one shuffle of the ball cells feed every roll-up."""
    plan = _plan(jobs.build_feature_table(spark, sf001))
    assert len(_scan_lines(plan, "deliveries")) == 1


def test_balls_are_shuffled_by_match_only(spark, sf001):
    """Copies are dropped or counted where the balls of a match meet."""
    matches, balls = (read_table(spark, table_path(sf001, name), name) for name in ("matches", "deliveries"))
    for frame in (tag_deliveries(balls, matches), feed_quality_report(matches, balls)):
        keys = re.findall(r"hashpartitioning\((.*), \d+\)", _plan(frame))
        assert any(k.startswith("match_id#") for k in keys) and not any("," in k for k in keys), keys

"""Hand-worked cases of the audit jobs. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from halftime.functions.columns import normalise_text_columns
from halftime.operators.audit import orphan_fits, repaired_balls, result_audit
from halftime.operators.quality import feed_quality_report
from halftime.plans.snapshot import halftime_snapshot
from halftime.sources.tables import DELIVERIES_SCHEMA, MATCHES_SCHEMA

DAY = dt.date(2020, 4, 1)
NOON = dt.datetime(2020, 4, 1, 12)


def frame(spark, schema, rows, **common):
    return spark.createDataFrame([tuple((common | row).get(f) for f in schema.fieldNames()) for row in rows], schema)


def matches(spark, *rows):
    return frame(spark, MATCHES_SCHEMA, rows, season="2020", team1="A", team2="B", match_date=DAY, ingested_at=NOON, winner="A", toss_decision="bat")


def balls(spark, *rows):
    return frame(
        spark, DELIVERIES_SCHEMA, rows, match_id=1, inning=1, over=0, ball=1, batting_team="A", bowling_team="B", batter="a", non_striker="n",
        bowler="b", batsman_runs=1, extra_runs=0, total_runs=1, is_wicket=0, feed_ts=NOON,
    )


def test_rows_that_name_a_missing_value_differently_are_no_copies(spark):
    feed = balls(spark, {"extras_type": None}, {"extras_type": "NA"}, {"extras_type": "NA"})
    counts = {r.check: r["count"] for r in feed_quality_report(matches(spark, {"id": 1}), feed).collect()}
    assert counts["repeat_copies"] == 1


@pytest.mark.parametrize(
    "second, winner, expected",
    [
        ([], "A", (None, "A", "file_only", 0)),
        ([{"total_runs": 9}], "A", ("B", "A", "differ", 0)),
        ([{"total_runs": 9}], None, ("B", None, "balls_only", 0)),
        ([{"total_runs": 2}], None, (None, None, "neither", 0)),
        # A tie of balls between two names goes to the first by code point.
        ([{"total_runs": 5, "batting_team": "b"}, {"total_runs": 5, "batting_team": "B"}], "B", ("B", "B", "agree", 0)),
    ],
)
def test_results_from_balls(spark, second, winner, expected):
    second = [{"inning": 2, "ball": n, "batting_team": "B"} | row for n, row in enumerate(second)]
    feed = balls(spark, {"ball": 1}, {"ball": 2}, *second)
    row = result_audit(matches(spark, {"id": 1, "winner": winner, "target_runs": 3}), feed).first()
    assert (row.ball_winner, row.file_winner, row.verdict, row.target_gap) == expected


def test_orphans_go_to_the_only_match_that_lacks_them(spark):
    games = matches(spark, {"id": 1}, {"id": 2, "match_date": DAY - dt.timedelta(days=1)}, {"id": 3, "team2": "C"})
    orphan = {"match_id": 99, "over": 3}
    feed = balls(
        spark,
        {"ball": 1}, {"match_id": 2, "ball": 2, "over": 3},  # balls in place
        orphan | {"ball": 2}, orphan | {"ball": 2},  # sent twice; match 2 holds this place
        orphan | {"ball": 4},  # matches 1 and 2 lack it
        orphan | {"ball": 5, "bowling_team": "C", "batting_team": None},  # only match 3 has this side
        orphan | {"ball": None},
    )
    feed = normalise_text_columns(feed)
    fits = orphan_fits(feed, games).cache()
    assert {(r.ball, r.fits, r.new_match_id) for r in fits.collect()} == {(2, 1, 1), (4, 2, None), (5, 1, 3), (None, 0, None)}
    assert fits.count() == 4
    mended = sorted((r.match_id, r.ball or 0) for r in repaired_balls(feed, games, fits).collect())
    assert mended == [(1, 1), (1, 2), (2, 2), (3, 5), (99, 0), (99, 4)]


def test_balls_sent_after_half_time_are_left_out(spark):
    later = NOON + dt.timedelta(hours=1)
    feed = balls(spark, {"total_runs": 4}, {"ball": 2, "feed_ts": later}, {"inning": 2, "feed_ts": later}, {"match_id": 2})
    (row,) = halftime_snapshot(matches(spark, {"id": 1}, {"id": 2}, {"id": 3}), feed).collect()
    assert (row.id, row.halftime_ts, row.late_rows, row.total_runs, row.balls) == (1, later, 1, 4, 1)

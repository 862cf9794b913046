"""Quarantine outputs of the ingest jobs, on small tables built here."""

from __future__ import annotations

import datetime as dt

from halftime.plans import ingest
from halftime.sources.tables import DELIVERIES_SCHEMA, MATCHES_SCHEMA


def _match(i, season="2010", t1="A", t2="B", winner="A"):
    return (i, season, "c", dt.date(2010, 4, 1), "League", None, "V", t1, t2, t1, "bat", winner, "runs", 5.0, 150,
            "u1", "u2", dt.datetime(2010, 4, 1, 20))


def _ball(mid, inning=1, over=0, ball=1, ts=0):
    return (mid, inning, "A", "B", over, ball, "p", "q", "r", 1, 0, 1, None, 0, None, None, None,
            dt.datetime(2010, 4, 1, 14) + dt.timedelta(seconds=ts))


def test_matches_quarantine_reasons(spark, tmp_path):
    rows = [_match(1), _match(2, season="next"), _match(3, t1="A", t2="A"), _match(4, t2=None), _match(5, season="2007/08")]
    clean, quarantine = ingest.matches_ingest(spark.createDataFrame(rows, MATCHES_SCHEMA), str(tmp_path / "m"))
    assert sorted((r.id, r.season_year) for r in clean.collect()) == [(1, 2010), (5, 2007)]
    reasons = {r.id: r.reason for r in quarantine.collect()}
    assert reasons == {2: "season without a four-digit year", 3: "team1 equals team2", 4: "missing team"}


def test_deliveries_drop_copies_and_quarantine(spark, tmp_path):
    matches = spark.createDataFrame([_match(1)], MATCHES_SCHEMA)
    rows = [_ball(1), _ball(1), _ball(1, ts=5), _ball(9), _ball(1, inning=5), _ball(1, over=20)]
    clean, quarantine = ingest.deliveries_ingest(spark.createDataFrame(rows, DELIVERIES_SCHEMA), matches, str(tmp_path / "d"))
    assert clean.count() == 2
    assert sorted(r.reason for r in quarantine.collect()) == ["inning out of range", "over out of range", "unknown match"]

"""Approximate aggregates against exact counts computed by DuckDB."""

from __future__ import annotations

from halftime import jobs
from tests.conftest import duck


def test_approx_distinct_within_five_percent(spark, sf01):
    got = {r["season"]: r for r in jobs.approx_distinct_batters(spark, sf01).collect()}
    exact = duck(sf01).sql(
        """SELECT CAST(regexp_extract(m.season, '([0-9]{4})', 1) AS INTEGER) AS season,
             count(DISTINCT d.batter) AS b, count(DISTINCT d.bowler) AS w
           FROM deliveries d JOIN matches m ON m.id = d.match_id GROUP BY 1"""
    ).fetchall()
    assert set(got) == {s for s, _, _ in exact}
    for season, b, w in exact:
        assert abs(got[season]["batters"] - b) <= 0.05 * b
        assert abs(got[season]["bowlers"] - w) <= 0.05 * w


def test_quantiles_within_rank_error(spark, sf01):
    rows = jobs.first_innings_total_quantiles(spark, sf01).collect()
    totals = duck(sf01).sql(
        """WITH t AS (SELECT match_id, coalesce(sum(total_runs), 0) AS t FROM deliveries WHERE inning = 1 GROUP BY 1)
           SELECT CAST(regexp_extract(m.season, '([0-9]{4})', 1) AS INTEGER) AS season, coalesce(t.t, 0) AS total
           FROM matches m LEFT JOIN t ON t.match_id = m.id
           WHERE m.winner IS NOT NULL AND m.winner NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL',
             'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""
    ).df()
    by_season = {s: sorted(g["total"].tolist()) for s, g in totals.groupby("season")}
    assert {r["season"] for r in rows} == set(by_season)
    assert len(rows) == 4 * len(by_season)
    for r in rows:
        values = by_season[r["season"]]
        n = len(values)
        assert r["count"] == n
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks, r
        assert any(abs(k - r["q"] * n) <= 0.01 * n + 1 for k in ranks), r

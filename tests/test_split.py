"""Season split: exact test count, past seasons in train, same seed same choice."""

from __future__ import annotations

import math

from halftime.plans.split import season_split


def test_split_counts_and_determinism(spark):
    rows = [(i, 2020 + (i % 3)) for i in range(1, 40)] + [(100 + i, 2023) for i in range(11)]
    table = spark.createDataFrame(rows, "id long, season int")
    a = {r.id: r.is_test for r in season_split(table).collect()}
    b = {r.id: r.is_test for r in season_split(table).collect()}
    assert a == b
    assert all(not a[i] for i, s in rows if s < 2023)
    assert sum(a[i] for i, s in rows if s == 2023) == math.ceil(11 / 2)
    c = {r.id: r.is_test for r in season_split(table, seed=7).collect()}
    assert sum(c.values()) == 6

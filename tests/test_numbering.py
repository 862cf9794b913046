"""Range-partitioned numbering against a brute-force count, with one hot group."""

from __future__ import annotations

import random

from halftime.operators.numbering import number_within_groups


def _brute(rows):
    out = {}
    for g, o, key in rows:
        out[key] = 1 + sum(1 for g2, o2, k2 in rows if g2 == g and (o2, k2) < (o, key))
    return out


def test_equals_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for key in range(600):
        # One hot group holds about a third of all rows; the others are small; some groups are null.
        g = "hot" if key % 3 == 0 else (None if key % 17 == 0 else f"g{rnd.randint(0, 9)}")
        rows.append((g, rnd.randint(0, 40), key))
    df = spark.createDataFrame(rows, "g string, o int, key int")
    got = number_within_groups(df, ["g"], ["o", "key"], "n", partitions=7)
    assert {r.key: r.n for r in got.collect()} == _brute(rows)


def test_global_numbering_without_groups(spark):
    rows = [(f"name{i:03d}", i) for i in reversed(range(250))]
    df = spark.createDataFrame(rows, "label string, key int")
    got = number_within_groups(df, [], ["label"], "n", partitions=6)
    assert sorted((r.n, r.label) for r in got.collect()) == [(i + 1, f"name{i:03d}") for i in range(250)]

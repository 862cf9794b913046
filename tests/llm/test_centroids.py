"""Vector clusters against a plain version that compares everything in every round."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from halftime.llm.centroids import cluster_vectors, displacements, reassign, squared_distances

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, clusters, rounds, width):
    kept = [(i, v) for i, v, _ in rows if v is not None and len(v) == width and None not in v and np.isfinite(v).all()]
    vectors = np.array([np.floor(256 * np.array(v, "f4").astype(float)) for _, v in kept]).astype(int)
    draw = lambda at: (kept[at][0] is None, hashlib.sha256(f"2:{kept[at][0]}".encode()).hexdigest(), vectors[at].tolist())
    middle = [vectors[at].tolist() for at in sorted(range(len(kept)), key=draw)[:clusters]]
    for number in range(rounds + 1):
        distances = ((vectors[:, None] - np.array(middle)[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for c in range(len(middle)):
            if number < rounds and (nearest == c).any():
                middle[c] = [sum(map(int, column)) // int((nearest == c).sum()) for column in vectors[nearest == c].T]
    least = distances.min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in middle]
    return [(i, int(c), int(d), int(least[nearest == c].sum()), int(least.sum()), digest[c]) for (i, _), c, d in zip(kept, nearest, least)]


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(4)
    middle = draw.standard_normal((7, 8))
    found = [(i, (middle[i % 7] + draw.standard_normal(8) / 2).astype("f4").tolist(), "x") for i in range(700)]
    # A third of all rows is one vector; some ids are repeated or null.
    found += [(1000 + i, [0.5] * 8, None) for i in range(350)] + found[:5] + [(None, [0.25] * 8, None)]
    nan = float("nan")
    return found + [(2000 + i, v, None) for i, v in enumerate([None, [], [nan] * 8, [None] * 8, [float("inf")] * 8, [1.0] * 7, [0.0] * 8])]


@pytest.mark.parametrize("block_rows", [64, 8192])
def test_equals_plain_rounds(spark, rows, block_rows):
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters=12, rounds=5, width=8, block_rows=block_rows).collect()
    key = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, got), key=key) == sorted(plain_clusters(rows, 12, 5, 8), key=key)


def test_fewer_vectors_than_clusters(spark, rows):
    some = rows[:3] + rows[-3:]
    got = cluster_vectors(spark.createDataFrame(some, SCHEMA), clusters=12, rounds=2, width=8).collect()
    assert sorted(map(tuple, got)) == sorted(plain_clusters(some, 12, 2, 8))
    assert cluster_vectors(spark.createDataFrame([], SCHEMA), clusters=12, rounds=2, width=8).collect() == []


def test_bounds_hold_and_save_comparisons():
    draw = np.random.default_rng(5)
    middle = draw.integers(-300, 300, (6, 10)).astype(float)
    vectors = middle[draw.integers(0, 6, 500)] + draw.integers(-80, 80, (500, 10))
    history, memory, compared = [middle], None, []
    for _ in range(6):
        memory, count = reassign(vectors, memory, history)
        compared.append(count)
        assert (memory["cluster"] == squared_distances(vectors, history[-1]).argmin(axis=1)).all()
        history.append(history[-1] + draw.integers(-9, 10, middle.shape))
    assert compared[0] == 500 and sum(compared[1:]) < 500


def test_displacement_is_not_the_sum_of_moves():
    there = np.array([[10.0, 0], [0, 0]])
    back = np.array([[0.0, 0], [0, 3]])
    own, others = displacements([np.zeros((2, 2)), there, back])
    assert own[0].tolist() == [0, 3] and others[0].tolist() == [3, 0]
    assert own[1].tolist() == [10, 3] and others[1].tolist() == [3, 10]

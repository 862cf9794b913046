"""Vector links and exact search against all pairs, with odd vectors among them."""

from __future__ import annotations

import re

import numpy as np
import pytest

from halftime.llm.top_k import top_k_inner_products
from halftime.llm.vector_dedup import bucket_links, link_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(3)
    base = draw.standard_normal((60, 16))
    near = np.concatenate([base[:10] + 0.05 * draw.standard_normal((10, 16)) for _ in range(6)])
    found = [(i, v.tolist(), "x") for i, v in enumerate(np.concatenate([base, near]).astype("f4"))]
    nan, odd = float("nan"), len(found)
    broken = [None, [], [0.0] * 16, [nan] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0] * 8]
    return found + [(odd + i, v, None) for i, v in enumerate(broken)]


def usable(vector, zero):
    return vector is not None and len(vector) == 16 and None not in vector and np.isfinite(vector).all() and (zero or any(vector))


@pytest.mark.parametrize("chunk_rows", [8, 2048])
def test_links_equal_all_pairs(spark, rows, chunk_rows):
    good = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows if usable(v, False)}
    links = {i: [j for j in good if j != i and good[i] @ good[j] >= 0.95] for i in good}
    got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, SCHEMA), chunk_rows=chunk_rows).collect()}
    assert len(got) == len(rows)
    assert all(r.n_links == len(links.get(i, ())) and r.kept == (r.component_id == i) for i, r in got.items())
    assert all(got[i].component_id == got[j].component_id for i in links for j in links[i])


def test_links_in_an_earlier_table_count_once():
    units = np.tile(np.eye(1, 8), (3, 1))
    keys = np.array([[1, 5], [1, 5], [2, 5]])
    links, roots = bucket_links(np.arange(3), units, keys, np.zeros(3, int), 1, 0.95)
    assert links.tolist() == [1, 1, 2] and roots.tolist() == [0, 0, 0]


def test_search_equals_full_sort(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    good = {i: np.floor(64 * np.array(v, "f4").astype(float)).astype(int) for i, v, _ in rows if usable(v, True)}
    got = top_k_inner_products(frame.where("vec_id % 7 = 0"), frame, k=5, query_rows=4, block_rows=16).collect()
    expected = []
    for q in (i for i in good if i % 7 == 0):
        best = sorted((-int(good[q] @ good[i]), i) for i in good if i != q)[:5]
        expected += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(r for r in map(tuple, got) if r[0] in good) == sorted(expected)


def test_search_tasks_do_not_grow_with_pairs_of_blocks(spark):
    draw = np.random.default_rng(6)
    vectors = draw.integers(-9, 9, (400, 4))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors.astype(float))], "vec_id long, embedding array<double>")
    found = top_k_inner_products(frame.where("vec_id % 7 = 0"), frame, k=3, scale=1, query_rows=2, block_rows=4)
    shuffles = re.findall(r"(\d+)\), REPARTITION_BY_NUM", found._jdf.queryExecution().toString())
    assert shuffles and max(map(int, shuffles)) < 1000  # of 2,900 pairs of blocks
    expected = [(q, rank + 1, i, s) for q in range(0, 400, 7) for rank, (s, i) in enumerate(sorted(((int(vectors[q] @ vectors[i]), i) for i in range(400) if i != q), key=lambda f: (-f[0], f[1]))[:3])]
    assert sorted(map(tuple, found.collect())) == expected


def test_rows_without_id_or_sent_twice(spark):
    one, other = [1.0, 2.0], [1.0, -2.0]
    frame = spark.createDataFrame([(1, one, "x"), (2, one, "x"), (2, one, "x"), (3, other, "x"), (None, one, "x"), (None, one, "x")], SCHEMA)
    got = sorted(map(tuple, link_vectors(frame).collect()), key=str)
    assert got == sorted([(1, 2, 1, True), *[(2, 2, 1, False)] * 2, (3, 0, 3, True), *[(None, 0, None, True)] * 2], key=str)
    best = top_k_inner_products(frame.where("vec_id = 1 or vec_id is null"), frame, k=2, scale=1).collect()
    assert [tuple(r) for r in best] == [(1, 1, 2, 5), (1, 2, 2, 5)]


@pytest.mark.parametrize("operator", [link_vectors, lambda f: top_k_inner_products(f, f)])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []

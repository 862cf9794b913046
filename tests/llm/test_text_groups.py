"""Near-duplicate sets, repeated passages and language-model scores against
plain Python versions, on small invented texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from corpus_pipeline import drop_near_duplicates
from halftime.llm.lm_score import score_documents
from halftime.llm.repeats import cut_repeats
from halftime.llm.set_join import join_similar

SCHEMA = "doc_id long, text string, block string, n_words int"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: random words, edited copies, shared passages and odd rows."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    text = lambda n: [draw.choice(words) for _ in range(n)]
    passage = text(30)
    found = [text(draw.randint(20, 120)) for _ in range(25)]
    for base in found[:6]:
        for _ in range(4):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            found.append(copy)
    found += [text(10) + passage + text(15) for _ in range(5)] + [text(5000), ["Only", "two"], ["only", "TWO"], ["a"] * 60]
    texts = [" \n".join(t) for t in found] + [None, "", " \t\n", "Été ÉTÉ"]
    numbered = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return numbered + numbered[:2]


def words_of(text, lower=True):
    raw = (text or "").encode()
    return (raw.lower() if lower else raw).split()


@pytest.mark.parametrize(("length", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_all_pairs(spark, rows, length, percent):
    sets = {}
    for i, text, *_ in rows:
        w = words_of(text)
        sets[i] = {tuple(w[k : k + length]) for k in range(max(1, len(w) - length + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    # Small chunks make every larger block meet in several tasks.
    got = join_similar(spark.createDataFrame(rows, SCHEMA), length, percent, chunk_grams=200).collect()
    assert sorted(map(tuple, got)) == sorted((i, len(sets[i]), group[i]) for i, *_ in rows)


@pytest.mark.parametrize("percent", [20, 34, 50, 67])
def test_groups_at_low_percentages(spark, percent):
    texts = ["x", "x y", "x y z", "a b c d e", "a b f", "g", "g h i j", "k l m n", "m n o p", "q r s", "s t u"]
    sets = [set(t.split()) for t in texts]
    group = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if 100 * len(one & other) >= percent * len(one | other):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    got = join_similar(frame, gram_words=1, percent=percent).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == group


def test_rows_without_id_are_kept(spark):
    texts = [(1, "one two three four five six"), (2, "one two three four five six"), (None, "a text of its own"), (None, None)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA)
    got = drop_near_duplicates(spark, docs, "").select("doc_id", "text").collect()
    assert sorted(map(tuple, got), key=str) == sorted([texts[0], *texts[2:]], key=str)


def test_repeated_passages(spark, rows):
    first = {}
    for i, text, *_ in rows:
        w = words_of(text, lower=False)
        for k in range(len(w) - 12):
            first[tuple(w[k : k + 13])] = min(i, first.get(tuple(w[k : k + 13]), i))
    expected = []
    for i, text, *_ in rows:
        w = words_of(text, lower=False)
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        expected.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    got = cut_repeats(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["doc_id", "text", "block", "kept_text", "n_words", "n_removed"]
    assert sorted(map(tuple, got.select("doc_id", "n_words", "n_removed", "kept_text").collect())) == sorted(expected)


@pytest.mark.parametrize("order, block_bytes", [(1, 4 << 20), (3, 4 << 20), (3, 500)])
def test_backoff_scores(spark, rows, order, block_bytes):
    grams = lambda w, n: Counter(tuple(w[k : k + n]) for k in range(len(w) - n + 1)) if n else Counter({(): len(w)})
    counts = [[grams(words_of(t), n) for n in range(order + 1)] for _, t, *_ in rows]
    totals = [sum((c[n] for c in counts), Counter()) for n in range(order + 1)]
    expected = []
    for (i, text, *_), own in zip(rows, counts):
        w, total = words_of(text), 0.0
        for k in range(len(w)):
            factor = 1.0
            for n in range(min(order, k + 1), 0, -1):
                gram = tuple(w[k - n + 1 : k + 1])
                if seen := totals[n][gram] - own[n][gram]:
                    total += math.log(factor * seen / (totals[n - 1][gram[:-1]] - own[n - 1][gram[:-1]]))
                    break
                factor *= 0.4
            else:
                total += math.log(factor / (totals[0][()] - own[0][()] + 1))
        expected.append((i, len(w), total))
    got = score_documents(spark.createDataFrame(rows, SCHEMA), order=order, block_bytes=block_bytes).collect()
    for a, b in zip(sorted((r.doc_id, r.n_words, r.log_score) for r in got), sorted(expected), strict=True):
        assert a[:2] == b[:2] and math.isclose(a[2], b[2], rel_tol=1e-6, abs_tol=1e-6)
    assert all((r.mean_log_score is None) == (r.n_words == 0) for r in got)


def test_backoff_scores_use_trigrams(spark):
    # After "b" alone, "c" and "d" are equally likely; after "a b" only "c" is known.
    frame = spark.createDataFrame([(1, "a b c", "x", 3), (2, "a b c", "x", 3), (3, "x b d", "x", 3)], SCHEMA)
    first = min(score_documents(frame).collect(), key=lambda r: r.doc_id)
    # The bigram "b c" alone would give the last word 1/2.
    assert math.isclose(first.log_score, math.log(1 / 6 * 1 / 1 * 1 / 1))


@pytest.mark.parametrize("operator", [join_similar, cut_repeats, score_documents])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []

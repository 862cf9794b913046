"""All five stages in a row, on odd rows and with and without labels."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

EXTRA = ("toxic", "passes", "threshold", "_text", "tag", "kept_text", "block", "hash", "_source")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: clean ones, some with an invented insult, a copy, repeated and empty rows."""
    draw = random.Random(9)
    text = lambda: " ".join(f"w{draw.randrange(5000)}" for _ in range(draw.randint(30, 90)))
    rows = [(i, text() + (" you blorp snarkle" if i % 5 == 0 else ""), f"s{i % 3}") for i in range(200)]
    rows += [(300, rows[1][1], "s1"), rows[2], (None, text(), "s0"), (None, rows[3][1], None), (301, None, None), (302, "", "s2"), (None, None, "s2"), (303, "x " * 30000, "s0")]
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), *["x"] * len(EXTRA)) for i, t, s in rows], SCHEMA)


@pytest.mark.parametrize("labelled", [True, False])
def test_stages(spark, documents, tmp_path, labelled):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(200)] if labelled else []
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = documents, {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        if name != "packing":
            assert out.columns == documents.columns
        docs = corpus_pipeline.store(out)
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    clean = [i for i in range(200) if i % 5 or not labelled]
    assert set(kept["toxicity"]) == {*clean, 300, 301, 302, 303, None} and kept["toxicity"].count(None) == 3
    # Document 300 copies document 1; a row given twice stays once.
    assert sorted(i for i in kept["near_duplicates"] if i is not None) == [*clean, 301, 302, 303]
    assert set(kept["near_duplicates"]) - {303} <= set(kept["repeated_passages"]) | {303}
    assert all(kept["source_mix"].count(i) <= 2 for i in clean)
    pieces = docs.where("doc_id is not null").groupBy("sequence_id").sum("length").collect()
    assert pieces and all(r[1] <= 4096 for r in pieces)
    assert len(corpus_pipeline.run(spark, str(tmp_path)).collect()) == docs.count()


def test_no_documents(spark, documents, tmp_path):
    documents.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

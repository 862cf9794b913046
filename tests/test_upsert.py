"""The merged feature table equals a full rebuild; replaying a batch or
resuming after a stopped merge leaves no duplicate or stale row."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from halftime.plans.features import match_feature_table
from halftime.plans.upsert import FeatureTableStore
from halftime.sources.tables import read_table, table_path


def _tables(spark, data_dir):
    return [read_table(spark, table_path(data_dir, t), t) for t in ("matches", "deliveries", "home_grounds")]


def _split(matches, deliveries, quantile):
    """Two loads cut at a quantile of the match ingest time."""
    micros = F.unix_micros(F.col("ingested_at").cast("timestamp"))
    cut = matches.agg(F.percentile_approx(micros, quantile, 10000)).first()[0]
    c = F.timestamp_micros(F.lit(cut)).cast("timestamp_ntz")
    first = (matches.filter(F.col("ingested_at") < c), deliveries.filter(F.col("feed_ts") < c))
    second = (matches.filter(F.col("ingested_at") >= c), deliveries.filter(F.col("feed_ts") >= c))
    return first, second


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_equals_rebuild_and_replay_is_a_no_op(spark, sf01, tmp_path):
    matches, deliveries, home = _tables(spark, sf01)
    first, second = _split(matches, deliveries, 0.5)
    store = FeatureTableStore(spark, str(tmp_path / "store"), home)
    store.build(*first, batch="one")
    merged = store.merge(*second, batch="two")
    full = match_feature_table(matches, deliveries, home)
    _same(merged, full)
    assert merged.groupBy("id").count().filter("count > 1").count() == 0
    versions = os.listdir(tmp_path / "store" / "versions")
    again = store.merge(*second, batch="two")
    assert os.listdir(tmp_path / "store" / "versions") == versions
    _same(again, full)
    assert store.applied() == ["one", "two"]


def test_resume_after_a_stopped_merge(spark, sf001, tmp_path):
    """A version folder without its commit (a merge stopped half way) is
    ignored; running the merge again completes it."""
    matches, deliveries, home = _tables(spark, sf001)
    first, second = _split(matches, deliveries, 0.3)
    root = tmp_path / "store"
    store = FeatureTableStore(spark, str(root), home)
    store.build(*first, batch="one")
    (root / "versions" / "000000002-stopped" / "cells").mkdir(parents=True)
    assert store.applied() == ["one"]
    _same(store.merge(*second, batch="two"), match_feature_table(matches, deliveries, home))


def test_several_small_batches(spark, sf001, tmp_path):
    """Late balls of old matches and new matches spread over three batches."""
    matches, deliveries, home = _tables(spark, sf001)
    (m1, d1), rest = _split(matches, deliveries, 0.4)
    (m2, d2), (m3, d3) = _split(*rest, 0.5)
    store = FeatureTableStore(spark, str(tmp_path / "store"), home)
    store.build(m1, d1, batch="a")
    store.merge(m2, d2, batch="b")
    _same(store.merge(m3, d3, batch="c"), match_feature_table(matches, deliveries, home))

"""A feature table kept current by merging batches of new and late rows, so
that after each merge it equals a full rebuild over everything seen so far.

What changes when a batch arrives:

* The ball-derived statistics of a match depend only on its own balls and
  its two sides. The store keeps the first-innings *cells* (one row per
  match, sides, batter and bowler, with additive measures) and the per-match
  statistics. A merge folds the new balls into the cells of the matches they
  touch and recomputes statistics for those matches only; the ball history
  is never re-read.
* Everything else is match-level and global: the name vocabularies, the
  season numbering and sizes, the stage flags, the current season and its
  weights, the labels. These are recomputed from the match table (one row
  per match, small next to the ball feed) on every merge, so a new team, a
  newly resolved match or a new season updates every row it affects.

Each committed state is a version folder ``versions/<seq>-<uuid>``; the
``commit`` table inside it is written last and lists the batches applied so
far. Readers take the latest committed version, so a merge stopped half way
leaves no trace, and a batch whose key is already listed is skipped, so
replaying a batch changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halftime import storage
from halftime.plans.features import (
    assemble_features,
    checked_resolved,
    delivery_cells,
    innings_statistics,
    match_side,
)

CELL_KEYS = ("match_id", "batting_team", "bowling_team", "batter", "bowler")

_COMMIT_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("batch", T.StringType())])


def merge_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cells of both inputs summed per cell key (all measures are additive)."""
    measures = [c for c in old.columns if c not in CELL_KEYS]
    both = old.unionByName(new)
    return both.groupBy(*CELL_KEYS).agg(*[F.sum(c).alias(c) for c in measures])


class FeatureTableStore:
    """Versioned feature table under ``root`` (a folder on the shared file system)."""

    def __init__(self, spark: SparkSession, root: str, home_grounds: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.home_grounds = home_grounds

    # -- versions ------------------------------------------------------------

    def _versions(self) -> list[str]:
        return storage.list_dirs(self.spark, os.path.join(self.root, "versions"))

    def _latest(self) -> str | None:
        done = [v for v in self._versions() if storage.finished(self.spark, os.path.join(v, "commit"))]
        return done[-1] if done else None

    def _part(self, version: str, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(version, name))

    def applied(self) -> list[str]:
        """Keys of the batches in the current state, in order."""
        latest = self._latest()
        if latest is None:
            return []
        return [r["batch"] for r in self._part(latest, "commit").orderBy("seq").collect()]

    def current(self) -> DataFrame:
        latest = self._latest()
        if latest is None:
            raise RuntimeError(f"no committed feature table under {self.root}")
        return self._part(latest, "features")

    def _new_version(self, seq: int) -> str:
        return os.path.join(self.root, "versions", f"{seq:09d}-{uuid.uuid4().hex}")

    def _write(self, version: str, name: str, df: DataFrame) -> DataFrame:
        """Write one part of a version and read it back, so later parts start
        from the stored rows instead of recomputing them."""
        df.write.mode("errorifexists").parquet(os.path.join(version, name))
        return self._part(version, name)

    def _commit(self, version: str, batches: list[str]) -> DataFrame:
        rows = [(i, b) for i, b in enumerate(batches)]
        self.spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1).write.parquet(os.path.join(version, "commit"))
        return self._part(version, "features")

    # -- build and merge -----------------------------------------------------

    def _features(self, version: str, matches: DataFrame, stats: DataFrame) -> DataFrame:
        table = assemble_features(match_side(checked_resolved(matches), self.home_grounds), stats)
        return self._write(version, "features", table)

    def build(self, matches: DataFrame, deliveries: DataFrame, batch: str) -> DataFrame:
        """Initial state from the first load (raw match and ball rows)."""
        if batch in self.applied():
            return self.current()
        version = self._new_version(1)
        matches = self._write(version, "matches", matches)
        cells = self._write(version, "cells", delivery_cells(deliveries))
        sides = checked_resolved(matches).select("id", "team1", "team2")
        stats = self._write(version, "stats", innings_statistics(cells, sides))
        self._features(version, matches, stats)
        return self._commit(version, [batch])

    def merge(self, matches: DataFrame, deliveries: DataFrame, batch: str) -> DataFrame:
        """Fold a batch of new or late match rows and balls into the table."""
        done = self.applied()
        if not done:
            return self.build(matches, deliveries, batch)
        if batch in done:
            return self.current()
        latest = self._latest()
        old_matches, old_cells, old_stats = (self._part(latest, n) for n in ("matches", "cells", "stats"))
        version = self._new_version(len(done) + 1)

        new_cells = self._write(version, "new_cells", delivery_cells(deliveries))
        touched = self._write(
            version,
            "touched",
            new_cells.select(F.col("match_id").alias("id"))
            .unionByName(matches.select("id"))
            .filter(F.col("id").isNotNull())
            .distinct(),
        )
        by_match = touched.withColumnRenamed("id", "match_id")
        kept_cells = old_cells.join(by_match, "match_id", "left_anti")
        redone_cells = merge_cells(old_cells.join(by_match, "match_id", "left_semi"), new_cells)
        cells = self._write(version, "cells", kept_cells.unionByName(redone_cells))

        # A match that is sent again replaces its earlier row.
        kept_matches = old_matches.join(matches.select("id").distinct(), "id", "left_anti").select(*old_matches.columns)
        all_matches = self._write(version, "matches", kept_matches.unionByName(matches.select(*old_matches.columns)))
        sides = checked_resolved(all_matches).select("id", "team1", "team2").join(touched, "id", "left_semi")
        redone_stats = innings_statistics(cells.join(by_match, "match_id", "left_semi"), sides)
        stats = self._write(version, "stats", old_stats.join(touched, "id", "left_anti").unionByName(redone_stats))
        self._features(version, all_matches, stats)
        return self._commit(version, done + [batch])

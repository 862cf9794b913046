"""The end-to-end training run and everything that reads its outputs.

A run lives in one folder of the shared file system, keyed by a
fingerprint of the input tables and of the library code. Each stage writes
its outputs into an attempt folder and finishes with a ``done`` marker; a
later call (or a restart after a failure) reuses every finished stage and
redoes only the unfinished ones. Stages:

    features -> split -> forest search -> scaler -> net search -> reports

The forest is saved as the table of its groves, the net as one row of weights.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halftime import storage
from halftime.config import FEATURES, FOREST_CANDIDATES, FOREST_FOLDS, FOREST_GRID, LABEL, MLP_CANDIDATES, MLP_FOLDS, MLP_GRID, SEED
from halftime.operators.evaluate import classification_report
from halftime.plans import forest, net, scale, search, split
from halftime.plans.blocks import pack_blocks

#: The first value of each list of the search grid.
SINGLE_FOREST = {name: values[0] for name, values in FOREST_GRID.items()}
SINGLE_NET = {"hidden_layers": (100,), "activation": "relu", "solver": "adam", "alpha": 0.0001, "learning_rate": "constant", "max_iter": 200}


def _rank_one(candidates: DataFrame, name: str) -> DataFrame:
    return candidates.filter(F.col("rank") == 1).select(
        F.lit(name).alias("search"), "candidate_id", "setting", "mean_cv_accuracy"
    )


def _predictions(scored: DataFrame, *first) -> DataFrame:
    prediction = (F.col("probability") > 0.5).cast("int").alias("prediction")
    return scored.select(*first, "id", F.col("label").cast("int").alias(LABEL), "probability", prediction)


class TrainingRun:
    """Stages of one training run under ``root``.

    ``table`` is a function returning the feature table (it is only called
    when the feature stage has not finished yet).
    """

    def __init__(self, spark: SparkSession, root: str, table, seed: int = SEED):
        self.spark = spark
        self.root = root
        self._table = table
        self.seed = seed

    # --- stage bookkeeping -------------------------------------------------

    def _finished_attempt(self, stage: str) -> str | None:
        for attempt in storage.list_dirs(self.spark, os.path.join(self.root, stage)):
            if storage.finished(self.spark, attempt + "/done"):
                return attempt
        return None

    def _new_attempt(self, stage: str) -> str:
        return os.path.join(self.root, stage, uuid.uuid4().hex)

    def _mark_done(self, attempt: str) -> None:
        self.spark.range(1).write.mode("errorifexists").parquet(attempt + "/done")

    def stage(self, name: str, build) -> str:
        """Folder of the finished stage ``name``, running ``build(folder)`` first if needed."""
        found = self._finished_attempt(name)
        if found:
            return found
        attempt = self._new_attempt(name)
        build(attempt)
        self._mark_done(attempt)
        return attempt

    # --- stages -------------------------------------------------------------

    def features(self) -> DataFrame:
        path = self.stage("features", lambda d: self._table().write.parquet(d + "/table"))
        return self.spark.read.parquet(path + "/table")

    def split(self) -> DataFrame:
        path = self.stage("split", lambda d: split.season_split(self.features(), self.seed).write.parquet(d + "/split"))
        return self.spark.read.parquet(path + "/split")

    def _labelled(self) -> DataFrame:
        t = self.features().join(self.split().select("id", "is_test"), "id")
        return t.withColumn("label", F.col(LABEL).cast("double"))

    def train_rows(self) -> DataFrame:
        return self._labelled().filter(~F.col("is_test"))

    def test_rows(self) -> DataFrame:
        return self._labelled().filter(F.col("is_test"))

    def _fold_blocks(self, rows: DataFrame, k: int) -> DataFrame:
        """Training rows in blocks, with the fold that holds each of them out."""
        folds = split.stratified_folds(self.train_rows(), k)
        return pack_blocks(rows.join(folds, "id"))

    def _weighted(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("weight", F.col("season_weight").cast("double"))

    def forest(self) -> tuple[DataFrame, DataFrame]:
        """``(candidates, groves)`` of the forest search: the best candidate's
        forest, refitted on all training rows."""

        def build(d):
            candidates = search.sample_candidates(FOREST_GRID, FOREST_CANDIDATES, self.seed)
            self._fold_blocks(self._weighted(self.train_rows()), FOREST_FOLDS).write.parquet(d + "/blocks")
            blocks = self.spark.read.parquet(d + "/blocks")
            fits = search.fold_fits(candidates, FOREST_FOLDS)
            found = forest.held_out_probabilities(blocks, fits, self.seed, os.path.join(self.root, "forest_fits"))
            rows = search.forest_rows(candidates, search.mean_accuracies(found, len(candidates), FOREST_FOLDS))
            best = next(candidates[r[0]] for r in rows if r[8] == 1)
            forest.grow_forests(blocks, [forest.Fit(best)], self.seed).write.parquet(d + "/model")
            self.spark.createDataFrame(rows, search.FOREST_RESULT_SCHEMA).write.parquet(d + "/candidates")

        path = self.stage("forest", build)
        return self.spark.read.parquet(path + "/candidates"), self.spark.read.parquet(path + "/model")

    def scaler(self) -> DataFrame:
        """Per-feature mean and std of the training rows."""
        path = self.stage("scaler", lambda d: scale.scaler_stats(self.train_rows()).write.parquet(d + "/stats"))
        return self.spark.read.parquet(path + "/stats")

    def scaled(self, rows: DataFrame, keep=("id", "label")) -> DataFrame:
        return scale.scale_columns(rows, self.scaler(), keep=keep)

    def mlp(self) -> tuple[DataFrame, tuple[dict, np.ndarray]]:
        """``(candidates, (setting, weights))`` of the perceptron search."""

        def build(d):
            candidates = search.sample_candidates(MLP_GRID, MLP_CANDIDATES, self.seed)
            self._fold_blocks(self.scaled(self.train_rows()), MLP_FOLDS).write.parquet(d + "/blocks")
            blocks = self.spark.read.parquet(d + "/blocks")
            fits = search.fold_fits(candidates, MLP_FOLDS)
            weights = net.fit_nets(blocks, fits, self.seed)
            nets = {number: (fit.setting, weights[number]) for number, fit in enumerate(fits)}
            found = net.net_probabilities(nets, blocks, {number: fit.held_out for number, fit in enumerate(fits)})
            rows = search.mlp_rows(candidates, search.mean_accuracies(found, len(candidates), MLP_FOLDS))
            best = next(candidates[r[0]] for r in rows if r[8] == 1)
            net.save_nets(self.spark, {0: (best, net.fit_nets(blocks, [forest.Fit(best)], self.seed)[0])}, d + "/model")
            self.spark.createDataFrame(rows, search.MLP_RESULT_SCHEMA).write.parquet(d + "/candidates")

        path = self.stage("mlp", build)
        return self.spark.read.parquet(path + "/candidates"), net.load_nets(self.spark, path + "/model")[0]

    def _test_blocks(self, rows: DataFrame) -> DataFrame:
        """All labelled rows in blocks; test rows are fold 1."""
        return pack_blocks(rows.join(self.split().select("id", F.col("is_test").cast("int").alias("fold")), "id"))

    def single_forest(self) -> DataFrame:
        """Test rows scored by one forest with the first value of each grid list."""

        def build(d):
            self._test_blocks(self._weighted(self._labelled().drop("is_test"))).write.parquet(d + "/blocks")
            blocks = self.spark.read.parquet(d + "/blocks")
            forest.grow_forests(blocks, [forest.Fit(SINGLE_FOREST, held_out=1)], self.seed).write.parquet(d + "/model")
            forest.forest_probabilities(self.spark.read.parquet(d + "/model"), blocks, {0: 1}).write.parquet(d + "/scored")

        return _predictions(self.spark.read.parquet(self.stage("single_forest", build) + "/scored"))

    def nets_by_activation(self) -> DataFrame:
        """Test rows scored by one net for each activation."""
        names = list(net.ACTIVATIONS)

        def build(d):
            self._test_blocks(self.scaled(self._labelled())).write.parquet(d + "/blocks")
            blocks = self.spark.read.parquet(d + "/blocks")
            settings = [{**SINGLE_NET, "activation": name} for name in names]
            weights = net.fit_nets(blocks, [forest.Fit(s, held_out=1) for s in settings], self.seed)
            nets = dict(enumerate(zip(settings, weights)))
            net.save_nets(self.spark, nets, d + "/model")
            net.net_probabilities(nets, blocks, dict.fromkeys(nets, 1)).write.parquet(d + "/scored")

        self.scaler()
        scored = self.spark.read.parquet(self.stage("nets_by_activation", build) + "/scored")
        return _predictions(scored, F.get(F.array(*[F.lit(n) for n in names]), F.col("fit")).alias("activation"))

    # --- reports ----------------------------------------------------------------

    def score_by_forest(self, rows: DataFrame) -> DataFrame:
        """id, label and the saved forest's probability of class 1 of ``rows``."""
        return forest.forest_probabilities(self.forest()[1], pack_blocks(rows))

    def score_by_net(self, rows: DataFrame) -> DataFrame:
        """The same by the saved net."""
        return net.net_probabilities({0: self.mlp()[1]}, pack_blocks(self.scaled(rows)))

    def forest_predictions(self) -> DataFrame:
        return _predictions(self.score_by_forest(self.test_rows())).select("id", F.col(LABEL).alias("label"), "prediction")

    def mlp_predictions(self) -> DataFrame:
        return _predictions(self.score_by_net(self.test_rows())).select("id", F.col(LABEL).alias("label"), "prediction")

    def forest_report(self) -> DataFrame:
        path = self.stage("forest_report", lambda d: classification_report(self.forest_predictions()).write.parquet(d + "/report"))
        return self.spark.read.parquet(path + "/report")

    def mlp_report(self) -> DataFrame:
        path = self.stage("mlp_report", lambda d: classification_report(self.mlp_predictions()).write.parquet(d + "/report"))
        return self.spark.read.parquet(path + "/report")

    def importances(self) -> DataFrame:
        path = self.stage("importance", lambda d: forest.importances(self.forest()[1]).write.parquet(d + "/importance"))
        return self.spark.read.parquet(path + "/importance")

    def best_candidates(self) -> DataFrame:
        f, _ = self.forest()
        m, _ = self.mlp()
        return _rank_one(f, "forest").unionByName(_rank_one(m, "net"))

    def summary(self) -> DataFrame:
        """One row per model: split sizes, best CV accuracy, test accuracy, best setting."""
        counts = self.split().agg(
            F.count_if(~F.col("is_test")).alias("train_rows"), F.count_if(F.col("is_test")).alias("test_rows")
        )
        best = self.best_candidates()
        self.importances()
        acc = self.forest_report().select(F.lit("forest").alias("search"), F.col("precision").alias("test_accuracy"), "label").unionByName(
            self.mlp_report().select(F.lit("net").alias("search"), F.col("precision").alias("test_accuracy"), "label")
        ).filter(F.col("label") == "accuracy").drop("label")
        return best.join(acc, "search").select(
            F.col("search").alias("model"),
            counts.select("train_rows").scalar().alias("train_rows"),
            counts.select("test_rows").scalar().alias("test_rows"),
            F.col("mean_cv_accuracy").alias("best_cv_accuracy"),
            "test_accuracy",
            F.col("setting").alias("best_setting"),
        )

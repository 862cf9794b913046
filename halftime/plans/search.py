"""Randomised model search with stratified cross-validation.

Candidates are distinct grid combinations drawn without replacement in a seeded
hash order (same seed, same draw). Each is fitted once for every fold, on the
rows of the other folds, and scored by plain accuracy on the held-out one. All
fits of a search run side by side, see ``forest`` and ``net``.
"""

from __future__ import annotations

import hashlib
import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halftime.config import SEED
from halftime.plans.forest import Fit


def sample_candidates(grid: dict, n: int, seed: int = SEED) -> list[dict]:
    """``n`` distinct combinations of ``grid`` in a seeded hash order."""
    keys = list(grid)
    combos = [dict(zip(keys, values)) for values in itertools.product(*(grid[k] for k in keys))]
    order = sorted(range(len(combos)), key=lambda i: hashlib.md5(f"{seed}:{i}".encode()).hexdigest())
    return [combos[i] for i in order[:n]]


def _text(v) -> str:
    if isinstance(v, tuple):
        return ",".join(str(x) for x in v)
    return str(v)


def setting_text(candidate: dict) -> str:
    """'name=value' pairs in grid order, e.g. 'n_estimators=100, max_depth=None, ...'."""
    return ", ".join(f"{k}={_text(v)}" for k, v in candidate.items())


def fold_fits(candidates: list[dict], folds: int) -> list[Fit]:
    """One fit for each candidate and held-out fold."""
    return [Fit(c, held_out=fold) for c in candidates for fold in range(folds)]


def mean_accuracies(predictions: DataFrame, candidates: int, folds: int) -> list[float]:
    """Mean over the folds of each candidate's accuracy on held-out rows.

    ``predictions`` has fit, label and probability, in the order of
    ``fold_fits``. A fold without rows counts as 0.
    """
    right = (F.col("probability") > 0.5) == (F.col("label") == 1)
    rows = predictions.groupBy("fit").agg(F.avg(right.cast("double")).alias("accuracy")).collect()
    sums = [0.0] * candidates
    for row in sorted(rows):
        sums[row.fit // folds] += row.accuracy
    return [total / folds for total in sums]


FOREST_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("candidate_id", T.IntegerType()),
        T.StructField("n_estimators", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("max_features", T.StringType()),
        T.StructField("min_samples_split", T.IntegerType()),
        T.StructField("class_weight", T.StringType()),
        T.StructField("bootstrap", T.BooleanType()),
        T.StructField("mean_cv_accuracy", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("setting", T.StringType()),
    ]
)

MLP_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("candidate_id", T.IntegerType()),
        T.StructField("hidden_layers", T.StringType()),
        T.StructField("activation", T.StringType()),
        T.StructField("solver", T.StringType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("learning_rate", T.StringType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("mean_cv_accuracy", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("setting", T.StringType()),
    ]
)


def ranks(means: list[float]) -> list[int]:
    """1 = highest mean; ties go to the lower candidate id."""
    order = sorted(range(len(means)), key=lambda i: (-means[i], i))
    out = [0] * len(means)
    for r, i in enumerate(order):
        out[i] = r + 1
    return out


def forest_rows(candidates: list[dict], means: list[float]) -> list[tuple]:
    rk = ranks(means)
    return [
        (i, int(c["n_estimators"]), c["max_depth"], c["max_features"], int(c["min_samples_split"]),
         c["class_weight"], bool(c["bootstrap"]), float(means[i]), rk[i], setting_text(c))
        for i, c in enumerate(candidates)
    ]


def mlp_rows(candidates: list[dict], means: list[float]) -> list[tuple]:
    rk = ranks(means)
    return [
        (i, _text(c["hidden_layers"]), c["activation"], c["solver"], float(c["alpha"]), c["learning_rate"],
         int(c["max_iter"]), float(means[i]), rk[i], setting_text(c))
        for i, c in enumerate(candidates)
    ]

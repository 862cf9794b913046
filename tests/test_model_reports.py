"""Reports on fitted models, on small rows and on the stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from halftime.config import FEATURES
from halftime.plans.features import match_feature_table
from halftime.plans.permutation import permutation_importance, scrambled_rows


def test_only_features_that_a_model_uses_cost_accuracy(spark):
    # The stand-in model tells the label from the first feature; the second is constant.
    rows = [(i * 3, float(i % 2), float(i % 2), 5.0, *[float(i)] * (len(FEATURES) - 2)) for i in range(40)]
    table = spark.createDataFrame(rows, ["id", "label", *FEATURES])
    shuffled = scrambled_rows(table, 2)
    assert shuffled.count() == 40 * 2 * 28
    # A shuffle moves values and invents none; other features stay.
    third = shuffled.where("repeat = 1 and variant = 2").select(FEATURES[2], FEATURES[3]).collect()
    assert sorted(r[0] for r in third) == sorted(r[1] for r in third) == [float(i) for i in range(40)]
    assert any(r[0] != r[1] for r in third)

    def model(frame):
        return frame.select("id", "label", F.col(FEATURES[0]).alias("probability"))

    found = sorted(permutation_importance(table, {"forest": model}, repeats=4).collect(), key=lambda r: r.position)
    assert [r.feature for r in found] == list(FEATURES) and {r.base_accuracy for r in found} == {1.0}
    assert 0.2 < found[0].drop < 0.8 and {(r.drop, r.spread) for r in found[1:]} == {(0.0, 0.0)}

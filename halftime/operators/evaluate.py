"""Evaluation of predicted classes: confusion counts, accuracy, the per-class
report, probability thresholding and verdict text. All reports come from one
aggregation of (label, prediction) pairs, whatever the number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halftime.functions.columns import fixed_decimals, safe_ratio, verdict


def stand_in_predictions(features: DataFrame) -> DataFrame:
    """label = team1_win; prediction = 1 when the toss winner is team1."""
    return features.select(
        "id",
        F.col("team1_win").alias("label"),
        F.coalesce(F.col("toss_winner_id") == F.col("team1_id"), F.lit(False)).cast("int").alias("prediction"),
    )


def _pair_counts(preds: DataFrame) -> DataFrame:
    """One row with the four confusion cells c<label><prediction>."""
    label, pred = F.col("label"), F.col("prediction")
    return preds.agg(
        *[F.count_if((label == a) & (pred == b)).alias(f"c{a}{b}") for a in (0, 1) for b in (0, 1)]
    )


def confusion_counts(preds: DataFrame) -> DataFrame:
    cells = _pair_counts(preds)
    return cells.selectExpr("stack(4, 0, 0, c00, 0, 1, c01, 1, 0, c10, 1, 1, c11) AS (label, prediction, count)").select(
        F.col("label").cast("int"), F.col("prediction").cast("int"), F.col("count").cast("bigint")
    )


def accuracy(preds: DataFrame) -> DataFrame:
    out = preds.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == F.col("prediction")).alias("correct")
    )
    acc = safe_ratio(F.col("correct"), F.col("rows"))
    return out.select("rows", "correct", acc.alias("accuracy"), fixed_decimals(acc, 4).alias("accuracy_text"))


def classification_report(preds: DataFrame) -> DataFrame:
    """Rows '0', '1', 'accuracy', 'macro avg', 'weighted avg'; zero denominators give 0."""
    c = _pair_counts(preds)
    c00, c01, c10, c11 = (F.col(n) for n in ("c00", "c01", "c10", "c11"))
    total = c00 + c01 + c10 + c11
    sup0, sup1 = c00 + c01, c10 + c11
    p0, r0 = safe_ratio(c00, c00 + c10), safe_ratio(c00, sup0)
    p1, r1 = safe_ratio(c11, c11 + c01), safe_ratio(c11, sup1)

    def f1(p, r):
        return F.when(p + r == 0, F.lit(0.0)).otherwise(F.lit(2.0) * p * r / (p + r))

    m = c.select(
        p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), sup0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), sup1.alias("s1"),
        total.alias("n"), safe_ratio(c00 + c11, total).alias("acc"),
    )

    def w(a, b):
        return safe_ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    m = m.select(
        "*",
        ((F.col("p0") + F.col("p1")) / 2).alias("mp"),
        ((F.col("r0") + F.col("r1")) / 2).alias("mr"),
        ((F.col("f0") + F.col("f1")) / 2).alias("mf"),
        w("p0", "p1").alias("wp"),
        w("r0", "r1").alias("wr"),
        w("f0", "f1").alias("wf"),
    )
    rows = (
        "stack(5, '0', p0, r0, f0, s0, '1', p1, r1, f1, s1, 'accuracy', acc, acc, acc, n, "
        "'macro avg', mp, mr, mf, n, 'weighted avg', wp, wr, wf, n) AS (label, precision, recall, f1, support)"
    )
    return m.selectExpr(rows).select(
        "label",
        F.col("precision").cast("double"),
        F.col("recall").cast("double"),
        F.col("f1").cast("double"),
        F.col("support").cast("bigint"),
    )


def probability_threshold(scored: DataFrame, prob_col: str = "p", key: str = "match_id") -> DataFrame:
    """Class 1 exactly when the probability is strictly above 0.5."""
    p = F.col(prob_col)
    return scored.select(key, p.alias("p"), (p > 0.5).cast("int").alias("predicted"), fixed_decimals(p, 2).alias("probability_text"))


def stand_in_probabilities(summary: DataFrame) -> DataFrame:
    """p = total_runs / (total_runs + 160) per innings summary row."""
    return summary.select("match_id", (F.col("total_runs") / (F.col("total_runs") + F.lit(160.0))).alias("p"))


def verdict_text(preds: DataFrame) -> DataFrame:
    return preds.select("id", "prediction", verdict(F.col("prediction")).alias("verdict"))


def _reports_sql():
    from halftime.operators.innings import INNINGS_SUMMARY_SQL
    from halftime.plans.features import MATCH_FEATURE_TABLE_SQL

    preds = f"""WITH f AS ({MATCH_FEATURE_TABLE_SQL}),
pr AS (SELECT id, team1_win AS label, CAST(coalesce(toss_winner_id = team1_id, false) AS INTEGER) AS prediction FROM f)"""
    confusion = preds + """,
pairs AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(label, prediction))
SELECT pairs.label, pairs.prediction, CAST(count(pr.id) AS BIGINT) AS count
FROM pairs LEFT JOIN pr ON pr.label = pairs.label AND pr.prediction = pairs.prediction
GROUP BY pairs.label, pairs.prediction"""
    acc = preds + """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE label = prediction) AS BIGINT) AS correct,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE label = prediction) / count(*) END AS accuracy,
  printf('%.4f', CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE label = prediction) / count(*) END)
    AS accuracy_text
FROM pr"""
    report = preds + """,
c AS (SELECT count(*) FILTER (WHERE label = 0 AND prediction = 0) AS c00, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS c01,
  count(*) FILTER (WHERE label = 1 AND prediction = 0) AS c10, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS c11 FROM pr),
m AS (SELECT *, CASE WHEN c00 + c10 = 0 THEN 0 ELSE c00 / (c00 + c10) END AS p0, CASE WHEN c00 + c01 = 0 THEN 0 ELSE c00 / (c00 + c01) END AS r0,
  CASE WHEN c11 + c01 = 0 THEN 0 ELSE c11 / (c11 + c01) END AS p1, CASE WHEN c10 + c11 = 0 THEN 0 ELSE c11 / (c10 + c11) END AS r1,
  c00 + c01 AS s0, c10 + c11 AS s1, c00 + c01 + c10 + c11 AS n FROM c),
g AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
  CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1, CASE WHEN n = 0 THEN 0 ELSE (c00 + c11) / n END AS acc FROM m)
SELECT '0' AS label, CAST(p0 AS DOUBLE) AS precision, CAST(r0 AS DOUBLE) AS recall, CAST(f0 AS DOUBLE) AS f1, CAST(s0 AS BIGINT) AS support FROM g
UNION ALL SELECT '1', p1, r1, f1, s1 FROM g
UNION ALL SELECT 'accuracy', acc, acc, acc, n FROM g
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM g
UNION ALL SELECT 'weighted avg', CASE WHEN n = 0 THEN 0 ELSE (p0 * s0 + p1 * s1) / n END,
  CASE WHEN n = 0 THEN 0 ELSE (r0 * s0 + r1 * s1) / n END, CASE WHEN n = 0 THEN 0 ELSE (f0 * s0 + f1 * s1) / n END, n FROM g"""
    verdicts = preds + """
SELECT id, prediction, CASE WHEN prediction = 1 THEN 'Team 1 Wins' ELSE 'Team 2 Wins' END AS verdict FROM pr"""
    threshold = f"""WITH s AS ({INNINGS_SUMMARY_SQL}), q AS (SELECT match_id, total_runs / (total_runs + 160.0e0) AS p FROM s)
SELECT match_id, p, CAST(p > 0.5 AS INTEGER) AS predicted, printf('%.2f', p) AS probability_text FROM q"""
    return confusion, acc, report, verdicts, threshold


CONFUSION_COUNTS_SQL, ACCURACY_SQL, CLASSIFICATION_REPORT_SQL, VERDICT_TEXT_SQL, PROBABILITY_THRESHOLD_SQL = _reports_sql()

"""Season-aware train/test split and stratified k-fold assignment.

Both are exact and deterministic and never gather a season or a class into
one task: positions come from the range-partitioned numbering operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halftime.config import LABEL, SEED
from halftime.operators.numbering import number_within_groups


def season_split(table: DataFrame, seed: int = SEED, test_fraction: float = 0.5) -> DataFrame:
    """``id, season, is_test``: past seasons train; of the n rows of the
    current (latest) season exactly ceil(n * test_fraction) are test, chosen
    by a seeded hash order (same seed, same choice)."""
    base = table.select("id", "season")
    # Scalar subqueries: one value each, computed once and inlined in the plan.
    current = base.filter(F.col("season") == base.select(F.max("season")).scalar())
    n_test = current.select(F.ceil(F.count(F.lit(1)) * F.lit(test_fraction))).scalar()
    draw = F.md5(F.concat(F.lit(str(seed)), F.lit(":"), F.col("id").cast("string")))
    ranked = number_within_groups(current.withColumn("_draw", draw), [], ["_draw", "id"], "_rank")
    test_ids = ranked.filter(F.col("_rank") <= n_test).select("id", F.lit(True).alias("_test"))
    out = base.join(test_ids, "id", "left")
    return out.select("id", "season", F.coalesce(F.col("_test"), F.lit(False)).alias("is_test"))


def _ceil_div(x, k: int):
    """Integer ceil(x / k) for integer columns (exact for |x| < 2**53)."""
    return (-F.floor(-x / F.lit(float(k)))).cast("long")


def stratified_folds(rows: DataFrame, k: int, label: str = LABEL, order: tuple = ("season", "id")) -> DataFrame:
    """``id, fold`` (0..k-1): classes keep their mix in every fold, no shuffle.

    Classes are numbered by first appearance in ``order``; ``S`` rows belong
    to earlier classes, the class has ``n`` rows and a row is the p-th of its
    class. Fold i takes a(i) = ceil((S+n-i)/k) - ceil((S-i)/k) rows of the
    class; a row goes to the smallest fold whose running quota exceeds p.
    """
    base = rows.select("id", label, *[c for c in order if c != "id"])
    classes = base.groupBy(label).agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct(*order)).alias("_first")
    )
    earlier = Window.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    classes = classes.withColumn("_s", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    pos = number_within_groups(base, [label], list(order), "_p")
    j = pos.join(classes, label).withColumn("_p", F.col("_p") - 1)
    s, n = F.col("_s"), F.col("_n")
    fold = F.lit(k - 1)
    cumulative = []
    total = None
    for i in range(k):
        a_i = _ceil_div(s + n - i, k) - _ceil_div(s - i, k)
        total = a_i if total is None else total + a_i
        cumulative.append(total)
    for i in reversed(range(k)):
        fold = F.when(cumulative[i] > F.col("_p"), F.lit(i)).otherwise(fold)
    return j.select("id", fold.cast("int").alias("fold"))


def stand_in_folds(table: DataFrame, ks=(3, 5)) -> DataFrame:
    """Folds for k in ``ks`` over the rows of seasons before the latest one."""
    past = table.filter(F.col("season") < table.select(F.max("season")).scalar())
    out = None
    for k in ks:
        part = stratified_folds(past, k).select(F.lit(k).alias("k"), "id", "fold")
        out = part if out is None else out.unionByName(part)
    return out


def _stand_in_folds_sql() -> str:
    from halftime.plans.features import MATCH_FEATURE_TABLE_SQL

    return f"""WITH f AS ({MATCH_FEATURE_TABLE_SQL}),
past AS (SELECT * FROM f WHERE season < (SELECT max(season) FROM f)),
r AS (SELECT id, team1_win, row_number() OVER (ORDER BY season, id) AS g,
  row_number() OVER (PARTITION BY team1_win ORDER BY season, id) - 1 AS p FROM past),
cls AS (SELECT team1_win, count(*) AS n, min(g) AS first FROM r GROUP BY team1_win),
cs AS (SELECT team1_win, n, coalesce(sum(n) OVER (ORDER BY first ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s
  FROM cls),
x AS (SELECT k, id, p, s, n FROM r JOIN cs USING (team1_win), (SELECT unnest([3, 5]) AS k)),
y AS (SELECT k, id, p, s, n, unnest(range(k)) AS i FROM x),
q AS (SELECT k, id, p, i, sum(ceil((s + n - i) / CAST(k AS DOUBLE)) - ceil((s - i) / CAST(k AS DOUBLE)))
  OVER (PARTITION BY k, id ORDER BY i) AS cum FROM y)
SELECT CAST(k AS INTEGER) AS k, id, CAST(min(i) AS INTEGER) AS fold FROM q WHERE cum > p GROUP BY k, id"""


STRATIFIED_FOLDS_SQL = _stand_in_folds_sql()

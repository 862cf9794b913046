"""Mix sources to target weights by hash thresholds, without sorting.

Every document has a fixed hash. A source that shall give a share of its words
takes the documents whose hash lies below a threshold, so a larger budget takes
a superset of a smaller one. The threshold comes from a histogram: words summed
by source and hash bucket, a running sum that finds the bucket in which the
budget ends, and a finer histogram of that one bucket only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halftime.llm.tables import read_table, store
from halftime.llm.words import WORD_PATTERN

#: Bits of the hash that each histogram resolves.
STEP_BITS = 12
STEPS = 4


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5, max_repeat: float = 2.0) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources in code-point order, null last, get the weights in turn. Targets
    share ``total_share`` of all words by weight; none exceeds ``max_repeat``
    times its source, and what is cut off is shared again by weight. That ends
    at one water level: the target is the smaller of cap and level x weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    choice = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    frame = sizes.withColumn("weight", choice).withColumn("cap", F.col("source_size") * max_repeat)
    # Sources fill up in order of cap / weight; the first ones that the level would overfill stay at their caps.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * total_share
    frame = frame.withColumn("level", (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    target = F.least("cap", F.coalesce(open_level * F.col("weight"), F.col("cap")))
    return frame.withColumn("target", target).select("source", "source_size", "target")


def document_hash(column: str | F.Column = "doc_id"):
    """48 even bits of the document's id."""
    return F.shiftrightunsigned(F.xxhash64(column, F.lit("mix")), 64 - STEP_BITS * STEPS)


def mix_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole passes over it, and the hash below which one more is taken.

    ``sized`` has source, size and hash. Each step sums words by bucket within
    the part that is still open and keeps the bucket in which the budget ends.
    """
    plan = targets.select(
        "source", "source_size", "target",
        F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).alias("passes"),
        F.lit(0).cast("long").alias("threshold"),
    )
    plan = plan.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    for step in range(STEPS):
        shift = STEP_BITS * (STEPS - 1 - step)
        plan = store(plan)
        open_part = plan.select(F.col("source").alias("s"), "threshold")
        inside = sized.join(open_part, F.col("source").eqNullSafe(F.col("s")))
        if step:
            inside = inside.where(F.shiftright("hash", shift + STEP_BITS) == F.shiftright("threshold", shift + STEP_BITS))
        sums = inside.groupBy("s", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("s").orderBy("bucket"))
        sums = sums.withColumn("until", running).join(plan.select(F.col("source").alias("p"), "rest"), F.col("s").eqNullSafe(F.col("p")))
        # Buckets wholly within the budget are taken; the next one is refined.
        # In the last step the bucket that comes nearest to the budget is the end.
        fits = F.col("until") - (F.col("words") / 2 if step == STEPS - 1 else 0) <= F.col("rest")
        taken = sums.groupBy("s").agg(
            F.coalesce(F.sum(F.when(fits, F.col("words"))), F.lit(0)).alias("within"),
            F.min(F.when(~fits, F.col("bucket"))).alias("next"),
            F.max("bucket").alias("last"),
        )
        plan = plan.join(taken, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source", "source_size", "target", "passes",
            F.coalesce(F.shiftleft(F.coalesce("next", F.col("last") + 1), shift), "threshold").alias("threshold"),
            (F.col("rest") - F.coalesce("within", F.lit(0))).alias("rest"),
        )
    # A source that whole passes exhaust gives no more, empty texts included.
    spent = (F.col("passes") > 0) & (F.col("target") <= F.col("passes") * F.col("source_size"))
    return store(plan.drop("rest").withColumn("threshold", F.when(spent, 0).otherwise(F.col("threshold"))))


def _measure(documents: DataFrame) -> DataFrame:
    size = F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    return store(documents.select("doc_id", "source", size.alias("size"), document_hash().alias("hash")))


def _plan(sized: DataFrame, weights: tuple[float, ...], total_share: float, max_repeat: float) -> DataFrame:
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return mix_thresholds(sized, source_targets(totals, weights, total_share, max_repeat)).withColumnRenamed("source", "_source")


def _copies():
    return F.col("passes") + F.when(F.col("hash") < F.col("threshold"), 1).otherwise(0)


def mix_documents(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5, max_repeat: float = 2.0) -> DataFrame:
    """doc_id, source, size, source_size, target, copies and taken of every document.

    Size is the number of words (a null or blank text has none). A document is
    taken ``copies`` times: the whole passes over its source, once more if its
    hash lies below the threshold. Rows with one doc_id share a hash and are
    taken alike. An empty table gives an empty result.
    """
    sized = _measure(documents)
    mixed = sized.join(_plan(sized, weights, total_share, max_repeat), F.col("source").eqNullSafe(F.col("_source")))
    return mixed.select("doc_id", "source", "size", "source_size", "target", _copies().alias("copies"), (_copies() * F.col("size")).alias("taken"))


def take_copies(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5, max_repeat: float = 2.0) -> DataFrame:
    """The rows of ``documents``, each as often as the mix takes it."""
    plan = _plan(_measure(documents), weights, total_share, max_repeat)
    names = [documents[c] for c in documents.columns]
    mixed = documents.join(plan, documents["source"].eqNullSafe(plan["_source"]))
    copies = plan["passes"] + F.when(document_hash(documents["doc_id"]) < plan["threshold"], 1).otherwise(0)
    number = "_".join(["copy", *documents.columns])  # a name that no column has
    return mixed.where(copies > 0).select(*names, F.explode(F.sequence(F.lit(1), copies.cast("int"))).alias(number)).drop(number)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents with weights 5, 2, 1 and 150 % of all words."""
    mixed = mix_documents(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")

"""From raw documents to training sequences in five stages.

Toxic documents go, one document of each near-duplicate group stays, passages
that an earlier document holds are cut, sources are mixed to their target
weights, and what is left is packed into sequences. Every stage reads what the
one before it wrote:

    run(spark, "/data/corpus")   # holds documents.parquet and labels.parquet
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halftime.llm import mixing, packing, repeats, set_join, toxicity
from halftime.llm.tables import read_table, store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity below one half."""
    terms, weights = toxicity.fit_model(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_texts(docs, terms, weights).where("toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its
    five-word shingles; of repeated rows one stays. Rows without an id are not
    compared and all stay."""
    named = docs.where("doc_id is not null")
    groups = set_join.join_similar(named)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    text = "_".join(["text", *docs.columns])  # a name that no column has
    single = named.withColumn(text, F.xxhash64("text")).join(kept, "doc_id", "left_semi")
    return single.dropDuplicates(["doc_id", text]).select(*docs.columns).unionByName(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of 13 words from earlier documents; a document
    that held nothing else goes, one without such a passage is unchanged."""
    cut = repeats.cut_repeats(docs).where("n_removed = 0 or kept_text != ''")
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept_text"))
    cut = cut.withColumn("text", text)
    if "n_chars" in docs.columns:
        size = F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text"))
        cut = cut.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of its source takes it: 0 to 2 times."""
    return mixing.take_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their places in sequences of 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs

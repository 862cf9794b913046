"""Groups of documents whose n-gram sets overlap: an exact T-occurrence join.

Two documents are linked when the Jaccard similarity of their sets of word
n-grams reaches a percentage. A partner of a document with n n-grams then
shares at least T = ceil(percent * n / 100) of them, so it occurs in T of the
document's inverted lists.

1. Equal sets are found by a digest and only one of each takes part further.
2. Each document posts its rarest n-grams: so many that a partner must share
   several of them. Rarity comes from a table of fixed size that counts all
   n-grams of the corpus by hash bucket; any order gives the same links, a good
   one keeps the lists of common passages out of the postings.
3. Documents fewer than half of whose postings occur elsewhere have no partner,
   so n-grams that a growing corpus repeats by chance let few through. What is
   left is small and meets in blocks: one for each smallest document of a
   posting list. Every linked pair shares a list and so a block.
4. Inside a block DivideSkip answers each document's T-occurrence query: merge
   its short inverted lists, keep candidates that occur often enough in them,
   and probe the long lists for those only. Blocks return a spanning forest of
   their links, never pairs. Large blocks are cut into chunks that meet pair by
   pair in tasks of bounded size.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halftime.llm.bloom import BloomFilter
from halftime.llm.components import connected_components
from halftime.llm.groups import limited_batches, sorted_groups
from halftime.llm.tables import read_table, store
from halftime.llm.words import run_hashes, split_words

#: Hash buckets of the rarity table: 2**BUCKET_BITS counts, whatever the corpus.
BUCKET_BITS = 18
SLICES = 64
#: n-grams compared in one task: a block above this is cut into chunks.
CHUNK_GRAMS = 1 << 21


def gram_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text, A-Z lower-cased.

    A text with fewer words than ``length`` has its whole sequence as its one
    n-gram, a text without words none.
    """
    words = split_words(texts, lower=True)
    runs = run_hashes(words.hashes, length)
    sets = []
    for low, high in zip(words.first[:-1], words.first[1:]):
        if high - low >= length:
            sets.append(np.unique(runs[low : high - length + 1]))
        else:
            sets.append(run_hashes(words.hashes[low:high], int(high - low)) if high > low else runs[:0])
    return sets


def _count_buckets(length: int):
    def count(batches):
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in limited_batches(batches, 0):
            runs = run_hashes(split_words(batch.column(0), lower=True).hashes, length)
            counts += np.bincount((runs >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=len(counts))
        parts = [part.tobytes() for part in counts.reshape(SLICES, -1)]
        yield pa.RecordBatch.from_pydict({"slice": pa.array(range(SLICES), pa.int32()), "counts": pa.array(parts, pa.binary())})

    return count


def rarity(documents: DataFrame, length: int) -> np.ndarray:
    """A byte for each hash bucket that grows with the number of n-grams in it."""
    counted = documents.select("text").mapInArrow(_count_buckets(length), "slice int, counts binary")

    def add(rows):
        total = sum(np.frombuffer(c, np.int64) for c in rows["counts"])
        return rows[["slice"]].head(1).assign(counts=[total.tobytes()])

    slices = counted.groupBy("slice").applyInPandas(add, "slice int, counts binary").orderBy("slice").collect()
    counts = np.concatenate([np.frombuffer(s.counts, np.int64) for s in slices]) if slices else np.zeros(1 << BUCKET_BITS)
    return np.minimum(255, 6 * np.log2(counts + 1)).astype(np.uint8)


def spare(n, percent: int):
    """Postings of which a partner with as few as n n-grams shares one: n - T + 1."""
    return n - -(-percent * n // 100) + 1


def _profile(length: int, percent: int, order: np.ndarray):
    def profile(batches):
        for batch in limited_batches(batches, 1):
            sizes, digests, postings, needed = [], [], [], []
            for grams in gram_sets(batch.column(1), length):
                n = len(grams)
                sizes.append(n)
                digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                rank = order[(grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)]
                count = min(n, 2 * spare(n, percent))
                postings.append(grams[np.lexsort((grams, rank))[:count]].view(np.int64))
                # The smallest possible partner decides how many postings must be shared.
                least = -(-percent * n // 100)
                # Up to 50 % a set may also share fewer n-grams in all than this asks for.
                needed.append(min(1 + spare(least, percent), least if percent <= 50 else n + 1))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0), "n": pa.array(sizes, pa.int64()), "digest": pa.array(digests, pa.binary()),
                    "needed": pa.array(needed, pa.int64()), "postings": pa.array(postings, pa.list_(pa.int64())),
                }
            )

    return profile


def _sets(length: int):
    def sets(batches):
        for batch in limited_batches(batches, 1):
            found = [s.tobytes() for s in gram_sets(batch.column(1), length)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "grams": pa.array(found, pa.binary()), "places": batch.column(2)})

    return sets


def linked_groups(sets: list[np.ndarray], percent: int, chunk: np.ndarray | None = None) -> np.ndarray:
    """Smallest position in each set's group, by DivideSkip within one block.

    With ``chunk`` only sets of different chunks are compared.
    """
    count = len(sets)
    group = np.arange(count)
    sizes = np.array([len(s) for s in sets])
    first = np.concatenate([[0], np.cumsum(sizes)])
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(count), sizes)
    order = np.argsort(values, kind="stable")
    new = np.ones(len(values), bool)
    new[1:] = values[order][1:] != values[order][:-1]
    list_of = np.empty(len(values), np.int64)
    list_of[order] = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(values)))
    owners = owner[order]

    for query in range(count - 1):
        grams, lists = sets[query], list_of[first[query] : first[query + 1]]
        least = -(-percent * len(grams) // 100)
        by_length = np.argsort(lengths[lists], kind="stable")
        short, long = by_length[: len(grams) - least + 1], by_length[len(grams) - least + 1 :]
        # Merge the short lists.
        sizes_of = lengths[lists[short]]
        within = np.arange(sizes_of.sum()) - np.repeat(np.cumsum(sizes_of) - sizes_of, sizes_of)
        merged = np.bincount(owners[np.repeat(starts[lists[short]], sizes_of) + within], minlength=count)
        able = (merged >= least - len(long)) & (merged > 0)
        able &= (100 * np.minimum(sizes, len(grams)) >= percent * np.maximum(sizes, len(grams))) & (np.arange(count) > query)
        if chunk is not None:
            able &= chunk != chunk[query]
        probes = np.sort(grams[long])
        for other in np.flatnonzero(able & (group != group[query])):
            if group[other] == group[query]:
                continue
            place = np.searchsorted(sets[other], probes)
            shared = merged[other] + np.count_nonzero(sets[other][np.minimum(place, sizes[other] - 1)] == probes)
            if 100 * shared >= percent * (len(grams) + sizes[other] - shared):
                low, high = sorted((group[query], group[other]))
                group[group == high] = low
    return group


def _search(percent: int):
    def search(batches):
        for block in sorted_groups(batches, ["block", "low", "high"]):
            if block.num_rows < 2:
                continue
            ids = block.column("doc_id").to_numpy()
            chunk = block.column("chunk").to_numpy()
            across = chunk if chunk.min() != chunk.max() else None
            if across is None and block.column("low")[0].as_py() != block.column("high")[0].as_py():
                continue
            group = linked_groups([np.frombuffer(g.as_py(), np.uint64) for g in block.column("grams")], percent, across)
            found = np.flatnonzero(group != np.arange(len(group)))
            if len(found):
                yield pa.RecordBatch.from_pydict({"a": pa.array(ids[found]), "b": pa.array(ids[group[found]])})

    return search


def join_similar(documents: DataFrame, gram_words: int = 5, percent: int = 80, chunk_grams: int = CHUNK_GRAMS) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents``.

    component_id is the smallest doc_id reachable over links, itself included.
    Null, empty and blank texts have an empty set and no links. Rows with one
    doc_id are one document for the links of their texts. An empty table gives
    an empty result; other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = rarity(documents, gram_words)
    profile = _profile(gram_words, percent, order)
    profiles = store(documents.mapInArrow(profile, "doc_id long, n long, digest binary, needed long, postings array<long>"))
    filled = profiles.where("n > 0")

    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = filled.select("doc_id", "digest").join(classes, "digest").where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    single = filled.join(classes.withColumnRenamed("first", "doc_id"), ["digest", "doc_id"]).dropDuplicates(["digest", "doc_id"])

    same = Window.partitionBy("gram")
    postings = single.select("doc_id", "digest", "n", "needed", F.explode("postings").alias("gram"))
    postings = postings.withColumns({"leader": F.min("doc_id").over(same), "others": F.count("*").over(same) - 1}).where("others > 0")
    found = postings.groupBy("doc_id", "digest", "n", "needed", "leader").agg(F.count("*").alias("lists"))
    mine = Window.partitionBy("doc_id", "digest")
    fewest = mine.orderBy("lists", "leader").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = found.withColumns({"shared": F.sum("lists").over(mine), "so_far": F.sum("lists").over(fewest)})
    # Partners share ``needed`` lists or more. Each may leave out fewer than half
    # of these, the leaders it meets in fewest lists, and one is still in common.
    members = store(found.where("shared >= needed and 2 * so_far > needed - 1").select("doc_id", "n", F.col("leader").alias("block")).distinct())

    blocks = members.groupBy("block").agg(F.count("*").alias("members"), F.ceil(F.sum("n") / chunk_grams).cast("int").alias("chunks"))
    members = members.join(blocks.where("members > 1"), "block").select("doc_id", "block", "chunks").distinct()
    members = members.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int"))
    members = members.withColumn("other", F.explode(F.expr("sequence(0, chunks - 1)")))
    place = F.struct("block", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "chunk")
    places = store(members.groupBy("doc_id").agg(F.collect_list(place).alias("places")))

    # The filter keeps texts without a possible partner out of the join's shuffle.
    wanted = BloomFilter(places.select("doc_id"))
    texts = documents.where(wanted.may_hold("doc_id")).join(places, "doc_id")
    sets = texts.select("doc_id", "text", "places").mapInArrow(_sets(gram_words), f"doc_id long, grams binary, places {places.schema['places'].dataType.simpleString()}")
    meeting = sets.select("doc_id", "grams", F.inline("places")).repartition("block", "low", "high").sortWithinPartitions("block", "low", "high", "doc_id")
    links = meeting.mapInArrow(_search(percent), "a long, b long")

    groups = connected_components(copies.unionByName(links)).withColumnRenamed("id", "doc_id")
    result = profiles.select("doc_id", F.col("n").alias("n_shingles")).join(groups, "doc_id", "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents with 85 % of their four-word shingles in common."""
    return join_similar(read_table(spark, data_dir, "documents"), gram_words=4, percent=85)

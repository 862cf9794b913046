"""The trie of conversation beginnings, with totals for every node.

Conversations are sorted by their turns and cut into shards at splitters drawn
from a sample. A node whose conversations lie in several shards is a beginning
of a splitter, so the splitters' own trie, the skeleton, holds all such nodes.
It is sent to every task. Each shard finishes all other nodes alone, in one walk
over its sorted conversations, and leaves partial totals for the skeleton, which
are added up by node and then from its leaves to the root.

A turn is known by the MD5 of its role and text from the first step on, so texts
are never sorted or moved.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halftime.llm.tables import store

KEY_BYTES = 16
#: Longer splitters are cut. A skeleton has at most this many nodes a shard.
SPLITTER_TURNS = 256
SAMPLE_PER_SHARD = 16
#: Ids that end at one skeleton node travel in pieces of this many.
ENDS_AT_ONCE = 5000
NO_ENDS = hashlib.sha256().hexdigest()

NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
#: What a shard leaves: finished nodes (``skeleton`` is the parent's number if it
#: belongs there), partial totals of skeleton nodes, and ids that end at them.
SHARD_SCHEMA = pa.schema([("kind", pa.string()), ("skeleton", pa.int32()), *[(c, pa.int64()) for c in NODE_COLUMNS], ("size", pa.int64()), ("ends", pa.string())])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): the keys of all turns in a row, and the bytes of each text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    step = F.struct("turn", key.alias("key"), F.octet_length(text).alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), step.alias("step"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["step"].dataType).alias("step")))
    paths = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return paths.select("conv_id", F.unhex(F.array_join("steps.key", "")).alias("path"), F.col("steps.size").alias("sizes"))


def choose_splitters(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """(path, conv_id) of at most ``shards - 1`` conversations that part the table
    about evenly; copies of one conversation are parted by their ids.

    About ``SAMPLE_PER_SHARD`` conversations a shard reach the driver, each with
    its first ``SPLITTER_TURNS`` turns.
    """
    share = min(1.0, SAMPLE_PER_SHARD * shards / max(paths.count(), 1))
    drawn = F.pmod(F.xxhash64("conv_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    beginning = F.substring("path", 1, KEY_BYTES * SPLITTER_TURNS).alias("path")
    sample = sorted((bytes(r.path), r.conv_id) for r in paths.where(drawn).select(beginning, "conv_id").collect())
    return sorted({sample[len(sample) * i // shards] for i in range(1, shards)}) if sample else []


def skeleton_numbers(splitters: list[tuple[bytes, int]]) -> dict[bytes, int]:
    """Every beginning of a splitter with its number, parents before children."""
    numbers = {b"": 0}
    for path, _ in splitters:
        for end in range(KEY_BYTES, len(path) + 1, KEY_BYTES):
            numbers.setdefault(path[:end], len(numbers))
    return numbers


class Node:
    """A node whose conversations are still being read."""

    __slots__ = ("number", "size", "first", "convs", "children", "leaves", "saved", "waiting", "ends", "digest")

    def __init__(self, number: int | None, size: int):
        self.number, self.size, self.first = number, size, None
        self.convs = self.children = self.leaves = self.saved = 0
        #: Finished children, held until the smallest id here is known.
        self.waiting: list[tuple] = []
        self.ends: list[str] = []
        self.digest = None

    def add(self, convs: int, first: int) -> None:
        self.convs += convs
        self.first = first if self.first is None else min(first, self.first)

    def end(self, conv_id: int) -> Iterator[tuple]:
        """Count a conversation whose last turn this is."""
        self.add(1, conv_id)
        if self.number is not None:
            self.ends.append(str(conv_id))
            if len(self.ends) == ENDS_AT_ONCE:
                yield self.pass_ends()
        elif self.digest is None:
            self.digest = hashlib.sha256(str(conv_id).encode())
        else:
            self.digest.update(f",{conv_id}".encode())

    def pass_ends(self) -> tuple:
        row = ("ends", self.number, int(self.ends[0]), *[None] * len(NODE_COLUMNS), ",".join(self.ends))
        self.ends = []
        return row


def walk_shard(rows: Iterable[tuple[bytes, int, list[int]]], numbers: dict[bytes, int]) -> Iterator[tuple]:
    """Rows of ``SHARD_SCHEMA`` from one shard's (path, conv_id, sizes), sorted."""
    stack = [Node(0, 0)]

    def close() -> Iterator[tuple]:
        node, depth = stack.pop(), len(stack)
        if stack:
            stack[-1].add(node.convs, node.first)
        if node.number is not None:
            if node.ends:
                yield node.pass_ends()
            yield ("part", node.number, node.first, depth, None, node.convs, node.children, node.leaves, node.saved, node.size, None)
            return
        node.leaves += not node.children
        node.saved += (node.convs - 1) * node.size
        for kind, _, conv_id, deeper, _, *rest in node.waiting:
            yield (kind, None, conv_id, deeper, node.first, *rest)
        parent = stack[-1]
        parent.children += 1
        parent.leaves += node.leaves
        parent.saved += node.saved
        ends = node.digest.hexdigest() if node.digest else None
        row = ("node", parent.number, node.first, depth, None, node.convs, node.children, node.leaves, node.saved, None, ends)
        if parent.number is None:
            parent.waiting.append(row)
        else:
            yield row

    before = b""
    for path, conv_id, sizes in rows:
        shared = 0
        while shared + 1 < len(stack) and path[shared * KEY_BYTES : (shared + 1) * KEY_BYTES] == before[shared * KEY_BYTES : (shared + 1) * KEY_BYTES]:
            shared += 1
        while len(stack) > shared + 1:
            yield from close()
        for depth in range(shared + 1, len(sizes) + 1):
            inside = stack[-1].number is not None
            stack.append(Node(numbers.get(path[: depth * KEY_BYTES]) if inside else None, sizes[depth - 1]))
        yield from stack[-1].end(conv_id)
        before = path
    while stack:
        yield from close()


def _walk(numbers: dict[bytes, int]):
    """Walk every shard of a partition that is sorted by shard, path and id."""

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), SHARD_SCHEMA)], schema=SHARD_SCHEMA)

    def run(batches):
        names = ("shard", "path", "conv_id", "sizes")
        rows = (row for batch in batches for row in zip(*[batch.column(c).to_pylist() for c in names]))
        out: list[tuple] = []
        row = next(rows, None)
        while row is not None:
            shard = row[0]

            def own():
                nonlocal row
                while row is not None and row[0] == shard:
                    yield row[1:]
                    row = next(rows, None)

            for found in walk_shard(own(), numbers):
                out.append(found)
                if len(out) == ENDS_AT_ONCE:
                    yield batch_of(out)
                    out = []
        if out:
            yield batch_of(out)

    return run


def _hash_ends(batches):
    """SHA-256 of each skeleton node's ids, read as a stream sorted by node and id."""
    node, digest = None, None
    for batch in batches:
        for number, ids in zip(batch.column("skeleton").to_pylist(), batch.column("ends").to_pylist()):
            if number == node:
                digest.update(f",{ids}".encode())
                continue
            if digest:
                yield pa.RecordBatch.from_pydict({"skeleton": pa.array([node], pa.int32()), "ends_sha256": [digest.hexdigest()]})
            node, digest = number, hashlib.sha256(ids.encode())
    if digest:
        yield pa.RecordBatch.from_pydict({"skeleton": pa.array([node], pa.int32()), "ends_sha256": [digest.hexdigest()]})


def _skeleton_rows(numbers: dict[bytes, int], walked: DataFrame) -> list[tuple]:
    """(number, the node's columns, ends_sha256) of all skeleton nodes."""
    parts = walked.where("kind = 'part'").groupBy("skeleton").agg(
        F.min("conv_id").alias("first"), *[F.sum(c).alias(c) for c in NODE_COLUMNS[3:]], F.max("size").alias("size")
    )
    totals = {r.skeleton: r.asDict() for r in parts.collect()}
    pieces = walked.where("kind = 'ends'").select("skeleton", "conv_id", "ends")
    ends = pieces.repartition("skeleton").sortWithinPartitions("skeleton", "conv_id").mapInArrow(_hash_ends, "skeleton int, ends_sha256 string")
    digests = {r.skeleton: r.ends_sha256 for r in ends.collect()}
    beginnings = list(numbers)
    parents = [numbers[b[:-KEY_BYTES]] if b else None for b in beginnings]
    if not totals:
        return []
    for number in reversed(range(len(beginnings))):  # children before parents
        node = totals[number]
        node["n_leaves"] += not node["n_children"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if number:
            above = totals[parents[number]]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    return [
        (n, totals[n]["first"], len(beginnings[n]) // KEY_BYTES, totals[parents[n]]["first"] if n else None, *[totals[n][c] for c in NODE_COLUMNS[3:]], digests.get(n, NO_ENDS))
        for n in range(len(beginnings))
    ]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shards: int | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, the root included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name ids
    without turns too. A node has the smallest id of the conversations that start
    with it (conv_id) and that of its parent, its depth in turns, how many
    conversations start with it, its children, the childless nodes in its subtree
    (n_leaves), the text bytes that storing each node of its subtree once would
    save (saved_tokens), and the SHA-256 of the ids that end at it, in order and
    joined by commas.

    Turns are sorted by number, null first; turns with one number are put in a
    fixed order that depends on role and text. A null role or text is empty; rows
    without a conv_id are left out; repeated rows are turns of their own. An empty
    table has no nodes. A conversation travels as one row of 20 bytes a turn.
    """
    spark = turns.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths = store(conversation_paths(turns, conversations))
    splitters = choose_splitters(paths, shards)
    numbers = skeleton_numbers(splitters)

    def place(batches):
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([bisect_right(splitters, key) for key in keys], pa.int32()), *batch.columns], ["shard", *batch.schema.names])

    placed = paths.mapInArrow(place, "shard int, conv_id long, path binary, sizes array<int>")
    placed = placed.repartition(shards, "shard").sortWithinPartitions("shard", "path", "conv_id")
    schema = ", ".join(["kind string", "skeleton int", *[f"{c} long" for c in NODE_COLUMNS], "size long", "ends string"])
    walked = store(placed.mapInArrow(_walk(numbers), schema))

    types = ", ".join(f"{c} long" for c in NODE_COLUMNS)
    skeleton = spark.createDataFrame(_skeleton_rows(numbers, walked), f"skeleton int, {types}, ends_sha256 string")
    above = skeleton.select("skeleton", F.col("conv_id").alias("above"))
    nodes = walked.where("kind = 'node'").join(F.broadcast(above), "skeleton", "left")
    nodes = nodes.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return nodes.select(*NODE_COLUMNS, F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256")).unionByName(skeleton.drop("skeleton"))

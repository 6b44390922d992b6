"""The prefix trie of a conversation table, built by ternary search trees.

Every distinct turn gets a number from a dictionary, so a conversation is a
short row of numbers.  Sorted and cut by range, each part goes into ternary
search trees of bounded size, where the beginnings that conversations share
are one node.  Only nodes on the first and last conversation of a tree can
also lie in the trees next to it; those few are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurekit.operators.reuse import materialize
from lurekit.plans.tables import ship_package, work_dir

#: Turns and conversations in one search tree, besides those of its last conversation.
TREE_ROWS = 100_000
#: ``path`` is set for nodes that other trees may share: ``key`` then names the node, else such a parent.
NODE = (
    "path long, depth long, key binary, parent binary, conv_id long, parent_conv_id long, n long, "
    "children long, leaves long, saved long, size long, ends binary, ends_from long"
)
_SCHEMA = [("path", pa.int64()), ("depth", pa.int64()), ("key", pa.binary()), ("parent", pa.binary()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), ("n", pa.int64())]
_SCHEMA = pa.schema([*_SCHEMA, *((c, pa.int64()) for c in ("children", "leaves", "saved", "size")), ("ends", pa.binary()), ("ends_from", pa.int64())])


class SearchTree:
    """A ternary search tree over turn numbers; each of its nodes is one beginning of conversations."""

    def __init__(self):
        self.turn, self.low, self.high, self.next = [0], [-1], [-1], [-1]
        self.up, self.depth, self.size, self.ends = [-1], [0], [0], [[]]

    def insert(self, turns: list[int], sizes: list[int]) -> list[int]:
        """The nodes of a conversation, from the root on; missing ones are added."""
        path, turn, low, high = [0], self.turn, self.low, self.high
        for number, size in zip(turns, sizes):
            above, side, at = path[-1], self.next, self.next[path[-1]]
            while at >= 0 and turn[at] != number:
                above, side = at, low if number < turn[at] else high
                at = side[at]
            if at < 0:
                at = side[above] = len(turn)
                for column, value in zip((turn, low, high, self.next, self.up, self.depth, self.size, self.ends), (number, -1, -1, -1, path[-1], len(path), size, [])):
                    column.append(value)
            path.append(at)
        return path

    def fill(self, rows: list[tuple[list[int], list[int], list[int]]]) -> tuple[list[int], list[int]]:
        """Insert sorted conversations, medians first to keep the tree balanced; the paths of the first and last."""
        paths, open_ranges = {}, [(0, len(rows))]
        while open_ranges:
            start, end = open_ranges.pop()
            if start < end:
                middle = (start + end) // 2
                turns, sizes, members = rows[middle]
                path = self.insert(turns, sizes)
                self.ends[path[-1]] = members
                if middle in (0, len(rows) - 1):
                    paths[middle] = path
                open_ranges += [(middle + 1, end), (start, middle)]
        return paths[0], paths[len(rows) - 1]

    def nodes(self, rows: list[tuple[list[int], list[int], list[int]]], tree_id: int) -> pa.RecordBatch:
        """All nodes in the form of ``NODE``."""
        paths = self.fill(rows)
        keys: dict[int, bytes] = {}
        for path in paths:
            mark = hashlib.blake2b(digest_size=16)
            for node in path:
                mark.update(self.turn[node].to_bytes(8, "little", signed=True))
                keys[node] = mark.digest()
        total = len(self.turn)
        n, first = [len(e) for e in self.ends], [e[0] if e else None for e in self.ends]
        children, leaves, saved = [0] * total, [0] * total, [0] * total
        # Nodes are numbered after their parents: backwards, every subtree is complete when it is reached.
        for node in range(total - 1, 0, -1):
            up = self.up[node]
            n[up] += n[node]
            first[up] = first[node] if first[up] is None else min(first[up], first[node])
            if node not in keys:
                saved[node] += (n[node] - 1) * self.size[node]
                leaves[node] = leaves[node] or 1
                children[up], leaves[up], saved[up] = children[up] + 1, leaves[up] + leaves[node], saved[up] + saved[node]
        out = []
        for node in range(total):
            if node not in keys:
                up, ends = self.up[node], self.ends[node]
                digest = hashlib.sha256(joined(ends)).digest() if ends else None
                out.append((None, self.depth[node], keys.get(up), None, first[node], None if up in keys else first[up], n[node], children[node], leaves[node], saved[node], None, digest, None))
        given: set[int] = set()
        for side, path in enumerate(paths):
            for node in path:
                row = (2 * tree_id + side, self.depth[node], keys[node], keys.get(self.up[node]))
                if node in given:  # counted on the other side
                    out.append((*row, None, None, 0, 0, 0, 0, self.size[node], None, None))
                else:
                    ends = self.ends[node]
                    out.append((*row, first[node], None, n[node], children[node], leaves[node], saved[node], self.size[node], joined(ends) if ends else None, ends[0] if ends else None))
            given.update(path)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _SCHEMA.types)], schema=_SCHEMA)


def joined(ids: list[int]) -> bytes:
    return ",".join(map(str, ids)).encode()


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of search trees over conversations (id, turns, sizes) sorted by turns and id."""
    rows, held, tree_id = [], 0, TaskContext.get().partitionId() << 32
    for batch in batches:
        for conv, turns, sizes in zip(*(c.to_pylist() for c in batch.columns)):
            if held >= TREE_ROWS:
                yield SearchTree().nodes(rows, tree_id)
                rows, held, tree_id = [], 0, tree_id + 1
            if rows and rows[-1][0] == turns:
                rows[-1][2].append(conv)
                held += 1
            else:
                rows.append((turns, sizes, [conv]))
                held += 1 + len(turns)
    if rows:
        yield SearchTree().nodes(rows, tree_id)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each key, from rows (key, ids) in order, with one key in memory at a time."""
    last, mark = None, None
    for batch in batches:
        out = []
        for key, ids in zip(*(c.to_pylist() for c in batch.columns[:2])):
            if key == last:
                mark.update(b"," + ids)
            else:
                if last is not None:
                    out.append((last, mark.digest()))
                last, mark = key, hashlib.sha256(ids)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*out)], ["key", "digest"])
    if last is not None:
        yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([mark.digest()], pa.binary())], ["key", "digest"])


def encoded_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turns`` (numbers from a dictionary of all turns) and ``sizes`` (bytes of their texts)."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    print_ = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    said = turns.where("conv_id is not null").select("conv_id", "turn", print_.alias("print"), F.octet_length(text).cast("long").alias("size"))
    # Numbers follow the order of the digests, so that turns in one place are always put in the same order.
    ordered = said.select("print").distinct().repartitionByRange("print").sortWithinPartitions("print")
    dictionary = materialize(ordered.withColumn("number", F.monotonically_increasing_id()))
    coded = said.join(dictionary, "print").select("conv_id", F.struct("turn", "number", "size").alias("said"))
    every = coded.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    told = every.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return told.select("conv_id", F.col("said.number").alias("turns"), F.col("said.size").alias("sizes"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of a conversation, the empty one included.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; a conversation
    is its rows in order of ``turn``, null first, and equal places are ordered
    by their content.  Null roles and texts are empty ones.  ``conversations``
    may name ids without any turn.  Rows without an id are left out, and an
    empty table has no nodes.  A conversation travels as one row with 16 bytes
    a turn.

    Columns: ``conv_id`` (the node's smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_bytes`` (text that the subtree stores once instead of once a
    member) and ``ends_sha256`` (digest of the ids that end at the node).
    """
    spark = turns.sparkSession
    ship_package(spark)
    coded = materialize(encoded_conversations(turns, turns.select("conv_id") if conversations is None else conversations))
    path = work_dir(spark, "conversation-trees")
    coded.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id").mapInArrow(_trees, NODE).write.parquet(path)
    found = spark.read.schema(NODE).parquet(path)
    inner, parts = found.where("path is null"), found.where("path is not null")

    sums = [F.sum(c).alias(c) for c in ("n", "children", "leaves", "saved")]
    merged = parts.groupBy("key", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("size").alias("size"), F.min("path").alias("owner"))
    shared_children = parts.where("parent is not null").select("key", "parent").distinct().groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("shared"))
    ends = parts.where("ends is not null").select("key", "ends", "ends_from").repartition("key").sortWithinPartitions("key", "ends_from").mapInArrow(_digests, "key binary, digest binary")
    children = F.col("children") + F.coalesce("shared", F.lit(0))
    own = merged.join(shared_children, "key", "left").join(ends, "key", "left").select(
        "key", "parent", "depth", "conv_id", "n", "owner", "digest", children.alias("children"),
        (F.col("leaves") + (children == 0).cast("long")).alias("leaves"), (F.col("saved") + (F.col("n") - 1) * F.col("size")).alias("saved"),
    )
    own = materialize(own)
    # Each shared node counts on one of its paths; there, it counts for itself and all nodes above it.
    below = Window.partitionBy("path").orderBy(F.desc("depth"))
    on_paths = parts.select("path", "key").join(own.select("key", "depth", "owner", "leaves", "saved"), "key")
    on_paths = on_paths.select("key", *(F.sum(F.when(F.col("owner") == F.col("path"), F.col(c)).otherwise(0)).over(below).alias(c) for c in ("leaves", "saved")))
    whole = on_paths.groupBy("key").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    names = own.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    shared = own.drop("leaves", "saved").join(whole, "key").join(names, "parent", "left")

    columns = ["conv_id", "depth", "parent_conv_id", "n", "children", "leaves", "saved", "digest"]
    inner = inner.withColumnRenamed("ends", "digest")
    under_shared = inner.where("key is not null").drop("parent_conv_id", "parent").join(names.withColumnRenamed("parent", "key"), "key")
    nodes = inner.where("key is null").select(columns).union(under_shared.select(columns)).union(shared.select(columns))
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", F.col("n").alias("n_convs"), F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_bytes"), F.coalesce(F.lower(F.hex("digest")), F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )

"""The trie of conversations that begin alike, and what storing each shared beginning once would save.

A node stands for the first turns that some conversations have in common. Its totals are those of its
children and its own, so children have to come first. Nodes are therefore sorted by depth, the deepest
first, and each sends its result to its parent through a priority queue, which returns it when the
parent's turn comes. No part of the trie is held in memory.

A node with under 1024 conversations belongs to the shard of its topmost ancestor with as few, so a shard
stays small however popular a beginning is. The nodes above the shards are few: at most one for each 1024
turns. They get the totals of whole shards, and form shards of under a million conversations in
the same way, and so on up to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grovecart.llm.spilling_queue import SpillingQueue
from grovecart.session import reliable

#: A level of shards holds nodes whose number of conversations has up to this many binary digits more.
LEVEL_DIGITS = 10
#: Results that wait for their parents in memory, in each task.
WAITING = 100_000
#: Ids that are joined to one text before they are hashed.
JOINED_IDS = 10_000
ROOT = bytes(16)

TOTALS = "conv_id bigint, depth int, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_bytes bigint, node binary, parent binary"


def paths(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``node``, ``parent`` and ``size`` for each turn.

    A node is named by a hash of all turns up to it, so equal beginnings have equal names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, depth, node = None, 0, ROOT
        for batch in batches:
            found = []
            for conv, one, two in zip(*(batch[c].to_pylist() for c in ("conv_id", "one", "two"))):
                if conv != current:
                    current, depth, node = conv, 0, ROOT
                parent, depth = node, depth + 1
                node = hashlib.blake2b(b"%b%d,%d" % (parent, one, two), digest_size=16).digest()
                found.append((depth, node, parent))
            columns = [pa.array(c, t) for c, t in zip(zip(*found), [pa.int32(), pa.binary(), pa.binary()])]
            if found:
                yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns, batch["size"]], ["conv_id", "depth", "node", "parent", "size"])

    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    hashed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"),
        "turn",
        F.xxhash64(*said).alias("one"),
        F.xxhash64(F.lit(1), *said).alias("two"),
        F.octet_length(said[1]).cast("bigint").alias("size"),
    )
    ordered = hashed.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "one", "two")
    return ordered.mapInArrow(run, "conv_id bigint, depth int, node binary, parent binary, size bigint")


def with_shards(steps: DataFrame, nodes: DataFrame, top_level: int) -> DataFrame:
    """Add to each node its ``shard``, named by the topmost node of the same level above it."""
    # Few nodes are above the lowest level, so no popular node is shuffled with all its turns.
    busy = nodes.where("level > 0").select("node", "level")
    levels = steps.join(busy, "node", "left").fillna(0, ["level"])
    tops = levels.groupBy("conv_id", "level").agg(F.min(F.struct("depth", "node"))["node"].alias("top"))
    shard = F.when(F.col("level") == top_level, F.lit(ROOT)).otherwise(F.col("top"))
    return nodes.join(tops, ["conv_id", "level"], "left").withColumn("shard", shard).drop("top")


def add_up(nodes: DataFrame, waiting: int) -> DataFrame:
    """Totals of all nodes of a level, ``nodes`` having what the levels below sent to them.

    A parent gives its children their ``parent_conv_id``. The top of a shard has none yet.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(waiting)
        names = TOTALS.replace(",", "").split()[::2]
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                shard, depth, node = row["shard"], row["depth"], row["node"]
                children, leaves, saved = row["children"], row["leaves"], row["saved"]
                for _, child in queue.take((shard, -depth, node)):
                    children, leaves, saved = children + 1, leaves + child[5], saved + child[6]
                    done.append((*child[:2], row["conv_id"], *child[3:]))
                saved += (row["n_convs"] - 1) * row["size"]
                totals = (row["conv_id"], depth, None, row["n_convs"], children, leaves or 1, saved, node, row["parent"])
                if node == shard:
                    done.append(totals)
                else:
                    queue.push(((shard, 1 - depth, row["parent"]), totals))
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in done], SCHEMA)

    return nodes.repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "node").mapInArrow(run, TOTALS)


SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int32()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved_bytes", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()),
])


def id_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, a digest of its ids in ascending order, joined by commas.

    Ids are sorted and joined piece by piece over all tasks, so that a node with very many takes one
    task few rows to hash.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = batch["node"].to_pylist(), batch["conv_id"].to_pylist()
            pieces, start = [], 0
            for k in range(1, len(ids) + 1):
                if k == len(ids) or nodes[k] != nodes[start] or k - start == JOINED_IDS:
                    pieces.append({"node": nodes[start], "first": ids[start], "ids": ",".join(map(str, ids[start:k]))})
                    start = k
            yield pa.RecordBatch.from_pylist(pieces, pa.schema([("node", pa.binary()), ("first", pa.int64()), ("ids", pa.string())]))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
        current, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if node == current:
                    state.update(b",")
                else:
                    done.append({"node": current, "ends_sha256": state.hexdigest()})
                    current, state = node, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pylist([r for r in done if r["node"] is not None], schema)
        if current is not None:
            yield pa.RecordBatch.from_pylist([{"node": current, "ends_sha256": state.hexdigest()}], schema)

    sorted_ids = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = sorted_ids.mapInArrow(join, "node binary, first bigint, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; turns are ordered by ``turn``, equal ones by a hash, and
    nulls count as empty texts. ``conversations`` may name further conversations, which have no turns.
    Rows without a ``conv_id`` are left out. Returns

    - ``conv_id``: the smallest id of the ``n_convs`` conversations that begin so
    - ``depth``: the number of turns; ``parent_conv_id``: the ``conv_id`` of the beginning without the last one
    - ``n_children`` and ``n_leaves``: beginnings that are one turn longer, and those that nothing continues
    - ``saved_bytes``: text saved by storing each turn of this beginning's continuations once, its own last turn included
    - ``ends_sha256``: a digest of the ids of the conversations that end here, ascending and joined by commas
    - ``node`` and ``parent``: names of the beginning and of the one before it
    """
    steps = reliable(paths(turns), "turn-paths")
    ends = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "node"))["node"].alias("node"))
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint")).distinct()
        ends = ids.join(ends, "conv_id", "full").withColumn("node", F.coalesce("node", F.lit(ROOT)))
    ends = reliable(ends, "conversation-ends")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    level = F.floor((F.length(F.bin("n_convs")) - 1) / LEVEL_DIGITS).cast("int")
    nodes = (
        steps.groupBy("node", "parent", "depth", "size")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
        .unionByName(root.where("n_convs > 0").select("*", F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).alias("depth"), F.lit(0).cast("bigint").alias("size")))
        .withColumn("level", level)
    )
    nodes = reliable(nodes, "trie-nodes")
    top_level = nodes.agg(F.max("level")).first()[0] or 0
    nodes = reliable(with_shards(steps, nodes, top_level), "trie-shards")

    sent, totals = None, []
    for k in range(top_level + 1):
        own = nodes.where(F.col("level") == k)
        if sent is None:
            own = own.select("*", *[F.lit(0).cast("bigint").alias(c) for c in ("children", "leaves", "saved")])
        else:
            own = own.join(sent, "node", "left").fillna(0, ["children", "leaves", "saved"])
        totals.append(reliable(add_up(own, WAITING), "trie-totals"))
        tops = [t.where("parent_conv_id IS NULL AND depth > 0") for t in totals]
        sent = reduce(DataFrame.union, tops).groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_bytes").alias("saved")
        )
    found = reduce(DataFrame.union, totals)
    above = nodes.where("level > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    found = found.join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    found = found.join(id_digests(ends), "node", "left")
    nothing = hashlib.sha256().hexdigest()
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    return found.select(*columns, F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"), "node", "parent")

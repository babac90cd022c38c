"""Near-duplicate documents through an inverted index of MinHash coordinates.

A document is the set of its word shingles. A signature holds the smallest hash of
the set under each of ``COORDINATES`` functions; two sets agree in about as many
coordinates as they share shingles. Only pairs with ``MIN_MATCHES`` agreements or
more are compared in full, and to find them a document is posted under just enough
of its rarest coordinate values: such a pair must meet in one of those lists.

Lists are not turned into pairs. The members of a list join the group of its most
popular member, from which copies mostly stem. Within a group, members are compared
with that one first, and only those that it doesn't resemble are compared with the
others. Links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecart.llm.components import components
from grovecart.llm.textblocks import blocks, mix, windows
from grovecart.session import reliable, table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
COORDINATES = 32
#: Of pairs exactly as similar as asked for, 1 in 50 million agrees in fewer coordinates; of closer ones, hardly any.
MIN_MATCHES = 12
#: Members of a group that one task compares. Larger groups are split.
GROUP_ROWS = 1500
#: Shingles are counted in two to this power of slots.
COUNT_BITS = 20

_FUNCTIONS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle has them all as one; one without words none.
    """
    for block in blocks(texts, lower=True):
        start, end = block.words()
        row, hashes = block.row_of(start), block.hashes(start, end)
        shingles = windows(hashes, words)
        cuts = np.searchsorted(row, np.arange(block.rows + 1))
        for first, last in zip(cuts[:-1], cuts[1:]):
            if last - first >= words:
                yield np.unique(shingles[first : last - words + 1])
            else:
                yield windows(hashes[first:last], last - first) if last > first else hashes[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The upper half of the smallest hash under each function."""
    low = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(shingles), 4096):
        low = np.minimum(low, (shingles[first : first + 4096, None] * _FUNCTIONS).min(0))
    return (low >> np.uint64(32)).astype(np.uint32)


def with_signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per row: its id, text key, number of shingles, a 128-bit key of the set and its signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, s1, s2, signs = [], [], [], []
            for x in shingle_sets(batch["text"], words):
                size.append(len(x))
                s1.append(int(mix(x).sum().view(np.int64)) if len(x) else None)
                s2.append(int(mix(x ^ np.uint64(0x5851F42D4C957F2D)).sum().view(np.int64)) if len(x) else None)
                signs.append(signature(x).astype(np.int64) if len(x) else None)
            values = [pa.array(size, pa.int64()), pa.array(s1, pa.int64()), pa.array(s2, pa.int64())]
            signs = pa.array(signs, pa.list_(pa.int64()))
            names = ["doc_id", "k1", "k2", "n_shingles", "s1", "s2", "signature"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names[:3]), *values, signs], names)

    return docs.mapInArrow(
        run, "doc_id bigint, k1 bigint, k2 bigint, n_shingles bigint, s1 bigint, s2 bigint, signature array<bigint>"
    )


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a 128-bit key of the text."""
    plain = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS STRING) AS text")
    return plain.select("doc_id", F.xxhash64("text").alias("k1"), F.xxhash64(F.lit(1), "text").alias("k2"), "text")


def candidate_groups(nodes: DataFrame) -> DataFrame:
    """``hub`` and ``node``: who may resemble whom, as groups around popular sets.

    Any two nodes that agree in ``MIN_MATCHES`` coordinates are in a group together.
    """
    posted = nodes.select("node", F.posexplode("signature").alias("at", "value"))
    posted = posted.select("node", (F.shiftleft(F.col("at").cast("bigint"), 32) + F.col("value")).alias("token"))
    shared = posted.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    lists = (
        posted.join(shared, "token")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("tokens"), F.sum("n").alias("popular"))
        .where(F.size("tokens") >= MIN_MATCHES)
        .select("node", "popular", F.explode(F.slice("tokens", 1, F.size("tokens") - (MIN_MATCHES - 1))).alias("posting"))
        .select("node", "popular", F.col("posting.token").alias("token"))
    )
    lists = reliable(lists, "postings")
    hubs = lists.groupBy("token").agg(
        F.max(F.struct("popular", "node")).alias("top"), F.count("*").alias("members")
    )
    hubs = hubs.where("members > 1").select("token", F.col("top.node").alias("hub"))
    return reliable(lists.join(hubs, "token").select("hub", "node").distinct(), "groups")


def link(group: pa.Table, similar: int) -> pa.Table:
    """Links that join the similar members of one group, or of one part of a larger group.

    ``role`` is 0 for the hub, 1 for a member, 2 for a visitor and 3 for a member that
    is a visitor elsewhere. Visitors are compared with the members only, and two that
    visit each other's parts just once. Without visitors all are compared with the
    hub, and those that don't resemble it with everyone, if the group has one part. In
    a larger group they are returned as links to themselves.
    """
    group = group.sort_by([("role", "ascending"), ("node", "ascending")])
    node, role = group["node"].to_numpy(), group["role"].to_numpy()
    signs = group["signature"].combine_chunks().flatten().to_numpy().reshape(len(node), -1).astype(np.uint32)
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["shingles"]]
    part = np.arange(len(node))

    def compare(k: int, others: np.ndarray | bool = True) -> None:
        for other in np.flatnonzero(others & (part != part[k]) & ((signs == signs[k]).sum(1) >= MIN_MATCHES)):
            if part[other] == part[k]:
                continue
            a, b = sets[k], sets[other]
            if 100 * min(len(a), len(b)) < similar * max(len(a), len(b)):
                continue
            both = len(np.intersect1d(a, b, assume_unique=True))
            if 100 * both >= similar * (len(a) + len(b) - both):
                low, high = sorted((part[k], part[other]))
                part[part == high] = low

    left = part[:0]
    visitors = np.flatnonzero(role == 2)
    if len(visitors):
        for k in visitors:
            compare(k, (role == 1) | (role == 3) & (node > node[k]))
    elif len(node):
        compare(0)
        apart = np.flatnonzero(part != part[0])
        if group["parts"][0].as_py() > 1:
            left = apart
        else:
            for k in apart:
                compare(k)
    linked = np.flatnonzero(part != np.arange(len(node)))
    hub = group["hub"].to_numpy()
    return pa.table(
        {
            "hub": np.concatenate([hub[linked], hub[left]]),
            "a": np.concatenate([node[linked], node[left]]),
            "b": np.concatenate([node[part[linked]], node[left]]),
        }
    )


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """How often shingles occur in the sets, by the upper bits of their hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for x in batch["shingles"]:
                np.add.at(counts, np.frombuffer(x.as_buffer(), np.uint64) >> np.uint64(64 - COUNT_BITS), 1)
        found = np.flatnonzero(counts)
        for first in range(0, len(found), 1 << 16):
            at = found[first : first + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["at", "n"])

    found = sets.select("shingles").mapInArrow(run, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[found["at"].to_numpy()] = found["n"].to_numpy()
    return counts


def regroup(groups: DataFrame, apart: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """``hub`` and ``node`` of smaller groups for the members ``apart`` from their hub.

    Two sets as similar as asked for share one of their rarest shingles, if each names
    one more than it may lack; this holds for any order of rarity that all sets use.
    Pages with a common template but their own content therefore don't meet again.
    """
    members = groups.join(apart.select("hub").distinct(), "hub", "left_semi").select("node").distinct()
    flagged = members.join(apart.select("node", F.lit(True).alias("apart")).distinct(), "node", "left")
    members = reliable(flagged.join(sets, "node").select("node", F.coalesce("apart", F.lit(False)).alias("apart"), "shingles"), "regrouped")
    shared = sets.sparkSession.sparkContext.broadcast(shingle_counts(members))  # of a fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, apart, x in zip(*(batch[c] for c in ("node", "apart", "shingles"))):
                x = np.frombuffer(x.as_buffer(), np.uint64)
                often = shared.value[x >> np.uint64(64 - COUNT_BITS)]
                rarest = x[np.lexsort((x, often))[: len(x) + 1 - -(-similar * len(x) // 100)]]
                size = len(rarest)
                values = [np.full(size, node.as_py()), np.full(size, apart.as_py()), np.full(size, often.mean()), rarest.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["node", "apart", "popular", "token"])

    posted = reliable(members.mapInArrow(run, "node bigint, apart boolean, popular double, token bigint"), "rarest")
    hubs = posted.groupBy("token").agg(
        F.max(F.struct("popular", "node")).alias("top"), F.count("*").alias("members"), F.max("apart").alias("apart")
    )
    hubs = hubs.where("members > 1 AND apart").select("token", F.col("top.node").alias("hub"))
    return reliable(posted.join(hubs, "token").select("hub", "node").distinct(), "groups")


def confirmed_links(groups: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """Links ``a``, ``b`` between similar nodes of each group.

    A group over ``GROUP_ROWS`` is dealt over several tasks with its hub in each. The
    members that don't resemble the hub are regrouped by their rarest shingles. Those
    that don't resemble the hub of a large new group either visit all its parts, in
    blocks of a bounded size, so no pair is lost and no task holds a whole group.
    """
    schema = "hub bigint, a bigint, b bigint"

    def run(rows: DataFrame) -> DataFrame:
        full = rows.join(sets, "node").select("hub", "part", "block", "parts", "node", "role", "signature", "shingles")
        return reliable(full.groupBy("hub", "part", "block").applyInArrow(lambda group: link(group, similar), schema), "links")

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))

    def dealt(count: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count))

    def with_hubs(groups: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The members with their parts, the links found, and the members unlike the hub of a large group."""
        sizes = groups.groupBy("hub").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("parts"))
        members = groups.where("node <> hub").join(sizes, "hub").select("hub", "node", "parts", dealt("parts").alias("part"), F.lit(1).alias("role"))
        hubs = sizes.select("hub", F.col("hub").alias("node"), "parts", each("parts").alias("part"), F.lit(0).alias("role"))
        links = run(members.unionByName(hubs).withColumn("block", F.lit(0).cast("bigint")))
        return members, links, links.where("a = b").select("hub", F.col("a").alias("node"))

    _, links, apart = with_hubs(groups)
    if not apart.isEmpty():
        members, more, apart = with_hubs(regroup(groups, apart, sets, similar))
        links = links.union(more)
        if not apart.isEmpty():
            crowd = apart.groupBy("hub").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("blocks"))
            apart = apart.withColumn("visits", F.lit(True))
            hosts = members.join(crowd, "hub").join(apart, ["hub", "node"], "left").withColumn("role", F.when(F.col("visits"), 3).otherwise(1))
            parts = members.select("hub", "parts").distinct()
            visitors = apart.join(crowd, "hub").join(parts, "hub").withColumn("block", dealt("blocks"))
            columns = ["hub", "node", "parts", "part", "block", "role"]
            visitors = visitors.select("hub", "node", "parts", each("parts").alias("part"), "block", F.lit(2).alias("role"))
            links = links.union(run(hosts.withColumn("block", each("blocks")).select(columns).unionByName(visitors)))
    return links.where("a <> b").select("a", "b")


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``doc_id``, ``k1``, ``k2``, ``n_shingles``, ``component_id`` and ``component`` for every row of ``docs``.

    Documents are linked if they share at least ``similar_percent`` of all their
    shingles; ``component_id`` is the smallest ``doc_id`` that links lead to, the own
    one included. Null and empty texts, and those of white space, have no shingles and
    are linked with nothing. A null ``doc_id`` is passed over when the smallest is
    taken. Rows with equal ids are documents of their own. ``k1`` and ``k2`` stand for
    the text, so that results can be joined to it. Other columns are ignored.
    """
    texts = keyed(docs)
    rows = reliable(with_signatures(texts, shingle_words), "signatures")
    nodes = (
        rows.where("n_shingles > 0")
        .groupBy("s1", "s2")
        .agg(F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"), F.min(F.struct("k1", "k2")).alias("key"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes = reliable(nodes, "nodes")  # stored with its ids, which are then the same for every reader
    groups = candidate_groups(nodes)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([x.tobytes() for x in shingle_sets(batch["text"], shingle_words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["node"], batch["signature"], found], ["node", "signature", "shingles"])

    wanted = nodes.join(groups.select("node").distinct(), "node", "left_semi").select("node", "signature", "key.*")
    # Copies of a text are reduced to one before they meet.
    texts = texts.join(wanted, ["k1", "k2"]).groupBy("node").agg(F.first("signature").alias("signature"), F.first("text").alias("text"))
    found = texts.mapInArrow(sets, "node bigint, signature array<bigint>, shingles binary")
    links = confirmed_links(groups, reliable(found, "sets"), similar_percent)

    labelled = nodes.select("s1", "s2", "node", "first_id").join(components(links), "node", "left")
    labelled = labelled.withColumn("root", F.coalesce("root", "node"))
    lowest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = labelled.join(lowest, "root").select("s1", "s2", "component_id", F.col("root").alias("component"))
    return rows.join(labels, ["s1", "s2"], "left").select(
        "doc_id", "k1", "k2", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "component"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest ``doc_id``.

    Of rows that share that id one stays. Texts without words are linked with nothing
    and all stay.
    """
    found = group_near_duplicates(docs, shingle_words, similar_percent)
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "k1", "k2")
    first = found.where("component IS NOT NULL").groupBy("component").agg(F.min(own).alias("first")).select("first.*")
    first = first.select(F.col("k1").alias("_k1"), F.col("k2").alias("_k2"), F.col("doc_id").alias("_first"))
    text, worded = F.col("text").cast("string"), F.coalesce(F.col("text").cast("string").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    keyed = docs.where(worded).select("*", F.xxhash64(text).alias("_k1"), F.xxhash64(F.lit(1), text).alias("_k2"))
    kept = keyed.join(first, ["_k1", "_k2"]).where(F.col("doc_id").cast("bigint").eqNullSafe(F.col("_first")))
    one = kept.dropDuplicates(["_k1", "_k2"]).select(*[F.col(f"`{c}`") for c in docs.columns])
    return one.unionByName(docs.where(~worded))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles; the first of each is kept."""
    found = group_near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))

"""Removal of passages that repeat across a corpus, byte for byte.

A byte goes if it lies in any string of ``length`` bytes that also starts elsewhere.
Equal strings have to meet before they can be compared, so every string is assigned
to an anchor inside it, the short piece of it with the smallest hash: equal strings
have equal anchors. The strings of one anchor overlap and form a stretch of text.
Anchors that occur once drop out after counting. The stretches of the others are
dealt by anchor, and all strings in them are sorted as suffixes. Stretches that are
equal within one text, as in a long run of one letter, are marked on the spot, and
only one of them is sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecart.llm.suffix_sort import repeated_strings
from grovecart.llm.textblocks import BLOCK_BYTES, Block, blocks, mix, windows
from grovecart.session import reliable, table

PASSAGE_BYTES = 200
#: Stretches that are sorted together. An anchor with more is dealt over several tasks.
SORTED_STRETCHES = 4000


def stretches(block: Block, length: int) -> tuple[np.ndarray, ...]:
    """Row, first and last string start, anchor position and anchor hash of each stretch."""
    size = length // 4  # of an anchor
    width = length - size + 1  # anchors to choose from in a string
    data, count = block.data, len(block.data)
    none = np.zeros(0, np.int64)
    if count < length:
        return none, none, none, none, none.astype(np.uint64)
    hashes = block.hashes(np.arange(count - size + 1), np.arange(size, count + 1))
    # The smallest hash, and the first of equal ones; a position takes the lower half.
    ranked = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    padded = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(ranked)] = ranked
    parts = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(parts, 1).ravel()
    behind = np.minimum.accumulate(parts[:, ::-1], 1)[:, ::-1].ravel()
    lowest = np.minimum(behind[: len(ranked) - width + 1], ahead[width - 1 : len(ranked)])
    anchor = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)

    inside = np.zeros(count + 1, np.int64)
    long = block.ends - block.starts >= length
    inside[block.starts[long]] += 1
    inside[block.ends[long] - length + 1] -= 1
    start = np.flatnonzero(np.cumsum(inside[: len(anchor)]))
    own = anchor[start]
    new = np.ones(len(start), bool)
    new[1:] = (own[1:] != own[:-1]) | (start[1:] != start[:-1] + 1)
    first = start[new]
    last = start[np.append(np.flatnonzero(new)[1:] - 1, len(start) - 1)] if len(start) else first
    return block.row_of(first), first, last, own[new], hashes[own[new]]


def segments(block: Block, length: int) -> Iterator[tuple[Block, int]]:
    """The block, or a single long text in parts, each with the number of bytes before it.

    Parts overlap so that every string of ``length`` bytes starts in exactly one of them.
    """
    if len(block.data) <= 2 * BLOCK_BYTES or block.rows > 1:
        yield block, 0
        return
    text = block.data[block.starts[0] : block.ends[0]]
    for before in range(0, len(text) - length + 1, BLOCK_BYTES):
        part = text[before : before + BLOCK_BYTES + length - 1]
        yield Block(block.first, part, np.array([0]), np.array([len(part)])), before


def equal_stretches(
    block: Block, row: np.ndarray, first: np.ndarray, last: np.ndarray, key: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Which stretches equal an earlier one of their text, and which equal any other."""
    later, any_ = np.zeros(len(row), bool), np.zeros(len(row), bool)
    order = np.lexsort((key, row))
    same = (row[order[1:]] == row[order[:-1]]) & (key[order[1:]] == key[order[:-1]])
    some = np.union1d(order[1:][same], order[:-1][same])  # only these can be equal
    if len(some):
        content = block.hashes(first[some], last[some] + length)
        order = np.lexsort((content, key[some], row[some]))
        some, content = some[order], content[order]
        same = (row[some[1:]] == row[some[:-1]]) & (key[some[1:]] == key[some[:-1]]) & (content[1:] == content[:-1])
        later[some[1:][same]] = True
        any_[some[1:][same]] = any_[some[:-1][same]] = True
    return later, any_


def anchors(texts: DataFrame, length: int) -> DataFrame:
    """What each text says of its anchors, and the ranges that repeat within it.

    A row has either an ``anchor`` and in how many different stretches of the text's
    ``segment`` it comes, or ``begin`` and ``end`` of repeated bytes.
    """
    schema = "anchor bigint, k1 bigint, k2 bigint, times bigint, segment bigint, begin bigint, end bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for whole in blocks(batch["text"]):
                for block, before in segments(whole, length):
                    row, first, last, _, key = stretches(block, length)
                    later, repeats = equal_stretches(block, row, first, last, key, length)
                    # Overlapping ranges become one; texts lie at least a byte apart.
                    begin, end, text = first[repeats], last[repeats] + length, row[repeats]
                    starts = np.flatnonzero(np.append(True, begin[1:] > end[:-1])) if len(begin) else np.zeros(0, np.int64)
                    stops = np.append(starts[1:], len(end))[: len(starts)] - 1
                    text = text[starts]
                    begin, end = (x - block.starts[text] + before for x in (begin[starts], end[stops]))

                    row, key = row[~later], key[~later]
                    order = np.lexsort((key, row))
                    row, key = row[order], key[order]
                    new = np.ones(len(row), bool)
                    new[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
                    times = np.diff(np.append(np.flatnonzero(new), len(row)))
                    row, key = row[new], key[new].view(np.int64)

                    own = pa.array(np.concatenate([row, text]) + block.first)
                    counted, found = pa.nulls(len(row), pa.int64()), pa.nulls(len(text), pa.int64())
                    values = [
                        pa.concat_arrays([pa.array(key), found]),
                        batch["k1"].take(own),
                        batch["k2"].take(own),
                        pa.concat_arrays([pa.array(times, pa.int64()), found]),
                        pa.array(np.full(len(own), before)),
                        pa.concat_arrays([counted, pa.array(begin)]),
                        pa.concat_arrays([counted, pa.array(end)]),
                    ]
                    yield pa.RecordBatch.from_arrays(values, ["anchor", "k1", "k2", "times", "segment", "begin", "end"])

    return texts.select("k1", "k2", "text").mapInArrow(run, schema)


def cut_stretches(texts: DataFrame, length: int) -> DataFrame:
    """The stretches of each text whose anchors are in its column ``shared``."""
    schema = "anchor bigint, part bigint, parts bigint, k1 bigint, k2 bigint, first bigint, at int, stretch binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for whole in blocks(batch["text"]):
                shared = batch["shared"].slice(whole.first, whole.rows).flatten()
                known, place = np.unique(shared.field("anchor").to_numpy(), return_index=True)
                parts = shared.field("parts").to_numpy()[place]
                for block, before in segments(whole, length):
                    row, first, last, at, key = stretches(block, length)
                    later, _ = equal_stretches(block, row, first, last, key, length)
                    key = key.view(np.int64)
                    found = np.minimum(np.searchsorted(known, key), len(known) - 1)
                    kept = (known[found] == key) & ~later
                    row, first, last, at, key, found = (x[kept] for x in (row, first, last, at, key, found))
                    own = pa.array(row + block.first)
                    k1, k2 = batch["k1"].take(own), batch["k2"].take(own)
                    dealt = mix(k1.to_numpy().view(np.uint64) + (first + before).astype(np.uint64))
                    part = (dealt % parts[found].astype(np.uint64)).astype(np.int64)
                    text = block.data.tobytes()
                    pieces = pa.array([text[a : b + length] for a, b in zip(first.tolist(), last.tolist())], pa.binary())
                    begin = pa.array(first - block.starts[row] + before)
                    values = [pa.array(key), pa.array(part), pa.array(parts[found]), k1, k2, begin, pa.array((at - first).astype(np.int32)), pieces]
                    yield pa.RecordBatch.from_arrays(values, ["anchor", "part", "parts", "k1", "k2", "first", "at", "stretch"])

    return texts.select("k1", "k2", "text", "shared").mapInArrow(run, schema)


FOUND = "k1 bigint, k2 bigint, begin bigint, end bigint, w1 bigint, w2 bigint"


def sort_stretches(table_: pa.Table, length: int) -> pa.RecordBatch:
    """Ranges of repeated bytes among whole anchor groups.

    Stretches of an anchor that was dealt over several parts also give the strings that
    are still single here, with a hash (``w1``, ``w2``) to compare between parts, and one
    of each repeated set with no range of its own.
    """
    column = {c: table_[c].to_numpy() for c in ("anchor", "part", "parts", "k1", "k2", "first", "at")}
    pieces = table_["stretch"].to_pylist()
    # Equal stretches are sorted once: all their strings repeat.
    seen: dict[tuple, int] = {}
    same = np.fromiter(
        (seen.setdefault(key, k) for k, key in enumerate(zip(column["anchor"], column["part"], pieces))), np.int64, len(pieces)
    )
    many = np.bincount(same, minlength=len(pieces)) > 1
    once = np.flatnonzero(same == np.arange(len(pieces)))
    size = np.array([len(pieces[k]) for k in once])
    data = np.frombuffer(b"".join([pieces[k] for k in once]), np.uint8)
    offset = np.cumsum(size) - size
    strings = size - length + 1
    owner = np.repeat(np.arange(len(once)), strings)
    within = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
    start = offset[owner] + within
    # Equal strings have the same anchor at the same distance.
    anchor = np.cumsum(np.diff(column["anchor"], prepend=column["anchor"][:1]) != 0)
    part = anchor * (int(column["part"].max()) + 1) + column["part"]
    group = part[once][owner] * length + column["at"][once][owner] - within
    equal = repeated_strings(data, start, group, length)
    repeats = (equal > 0) | many[once][owner]

    # Runs of repeated strings, for each stretch that was sorted and then for its copies.
    edge = np.ones(len(owner), bool)
    edge[1:] = (owner[1:] != owner[:-1]) | (repeats[1:] != repeats[:-1])
    begin = np.flatnonzero(edge)
    stop = np.append(begin[1:], len(owner)) - 1
    run = repeats[begin]
    begin, stop = begin[run], stop[run]
    copies = np.flatnonzero(same != np.arange(len(pieces)))
    text = np.concatenate([once[owner[begin]], copies])
    low = np.concatenate([within[begin], np.zeros(len(copies), np.int64)])
    high = np.concatenate([within[stop], [len(pieces[k]) - length for k in copies]]).astype(np.int64)
    ranges = [column["k1"][text], column["k2"][text], column["first"][text] + low, column["first"][text] + high + length]

    split = column["parts"][once][owner] > 1
    leader = np.zeros(len(owner), bool)
    leader[np.unique(equal, return_index=True)[1]] = True
    told = np.flatnonzero(split & (~repeats | (leader & (equal > 0)) | (many[once][owner] & (equal == 0))))
    block = Block(0, data, offset, offset + size)
    w1 = block.hashes(start[told], start[told] + length) if len(told) else np.zeros(0, np.uint64)
    halves = block.hashes(start[told], start[told] + length // 2) if len(told) else w1
    w2 = mix(w1 ^ windows(halves, 1))
    whose = once[owner[told]]
    at = column["first"][whose] + within[told]
    open_ = ~repeats[told]
    none = np.full(len(low), None)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([ranges[0], column["k1"][whose]])),
            pa.array(np.concatenate([ranges[1], column["k2"][whose]])),
            pa.concat_arrays([pa.array(ranges[2]), pa.array(at, mask=~open_)]),
            pa.concat_arrays([pa.array(ranges[3]), pa.array(at + length, mask=~open_)]),
            pa.concat_arrays([pa.array(none, pa.int64()), pa.array(w1.view(np.int64))]),
            pa.concat_arrays([pa.array(none, pa.int64()), pa.array(w2.view(np.int64))]),
        ],
        ["k1", "k2", "begin", "end", "w1", "w2"],
    )


def repeated_ranges(found: DataFrame, length: int) -> DataFrame:
    """``k1``, ``k2`` and byte ranges of repeated strings, from cut stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for first in range(0, len(batch), SORTED_STRETCHES):
                part = batch.slice(first, SORTED_STRETCHES)
                held.append(part)
                if sum(map(len, held)) < SORTED_STRETCHES:
                    continue
                # Up to the last whole group; a group never exceeds what one part may hold by much.
                rows = pa.Table.from_batches(held)
                a, p = rows["anchor"].to_numpy(), rows["part"].to_numpy()
                cut = np.flatnonzero((a != a[-1]) | (p != p[-1]))
                cut = cut[-1] + 1 if len(cut) else 0
                if cut:
                    yield sort_stretches(rows.slice(0, cut), length)
                held = rows.slice(cut).combine_chunks().to_batches()
        if sum(map(len, held)):
            yield sort_stretches(pa.Table.from_batches(held), length)

    dealt = found.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    return dealt.mapInArrow(run, FOUND)


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``k1``, ``k2``, ``text`` and ``copies`` for each text; copies meet already reduced."""
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keyed = texts.select(F.xxhash64("text").alias("k1"), F.xxhash64(F.lit(1), "text").alias("k2"), "text")
    return keyed.groupBy("k1", "k2").agg(F.first("text").alias("text"), F.count("*").alias("copies"))


def apply_cuts(texts: DataFrame, length: int) -> DataFrame:
    """Remove the ranges in ``cuts`` from each text; of a text with copies, all if it is long enough."""
    schema = "k1 bigint, k2 bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts, copies = batch["cuts"], batch["copies"].to_numpy()
            for block in blocks(batch["text"]):
                rows = []
                for k in range(block.rows):
                    at = block.first + k
                    text = block.data[block.starts[k] : block.ends[k]]
                    change = np.zeros(len(text) + 1, np.int64)
                    if copies[at] > 1 and len(text) >= length:
                        change[[0, -1]] = 1, -1
                    elif cuts[at].is_valid:
                        ranges = cuts[at].values
                        np.add.at(change, ranges.field("begin").to_numpy(), 1)
                        np.add.at(change, ranges.field("end").to_numpy(), -1)
                    gone = np.cumsum(change[:-1]) > 0
                    spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(len(gone) > 0 and gone[0])
                    rows.append((len(text), int(gone.sum()), spans, text[~gone].tobytes()))
                own = [batch[c].slice(block.first, block.rows) for c in ("k1", "k2")]
                values = [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()])]
                yield pa.RecordBatch.from_arrays([*own, *values], ["k1", "k2", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.select("k1", "k2", "text", "copies", "cuts").mapInArrow(run, schema)


def remove_repeated_passages(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """One row for each distinct text of ``docs``: what was removed and the bytes ``kept``.

    A byte is removed if a string of ``length`` bytes over it also starts anywhere else
    in ``docs``, in the same text or another; strings never cross texts. All copies of a
    repeated passage go, the first included. ``k1`` and ``k2`` are the text's
    ``xxhash64(text)`` and ``xxhash64(1, text)``. A null text counts as empty, and texts
    shorter than ``length`` stay whole. Repeated rows are copies of each other. A cut can
    fall inside a character, so ``kept`` is binary. Other columns are ignored.
    """
    texts = distinct_texts(docs)
    keyed = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = reliable(anchors(keyed.select(F.xxhash64("text").alias("k1"), F.xxhash64(F.lit(1), "text").alias("k2"), "text"), length), "anchors")
    shared = (
        found.where("anchor IS NOT NULL")
        .groupBy("anchor")
        .agg(
            F.sum("times").alias("n"),
            F.max("times").alias("most"),
            *[f(c).alias(f"{name}_{c}") for c in ("k1", "segment") for name, f in (("low", F.min), ("high", F.max))],
        )
        .where("low_k1 < high_k1 OR low_segment < high_segment OR most > 1")
        .select("anchor", F.ceil(F.col("n") / SORTED_STRETCHES).alias("parts"))
    )
    wanted = found.join(shared, "anchor").groupBy("k1", "k2").agg(F.collect_set(F.struct("anchor", "parts")).alias("shared"))
    ranges = repeated_ranges(cut_stretches(texts.join(wanted, ["k1", "k2"]), length), length)
    ranges = reliable(ranges, "ranges")
    between = (
        ranges.where("w1 IS NOT NULL")
        .groupBy("w1", "w2")
        .agg(F.collect_list(F.struct("k1", "k2", "begin", "end")).alias("strings"))
        .where(F.size("strings") > 1)
        .select(F.inline("strings"))
        .where("begin IS NOT NULL")
    )
    own = found.where("anchor IS NULL").select("k1", "k2", "begin", "end")
    cuts = ranges.where("w1 IS NULL").select("k1", "k2", "begin", "end").union(between).union(own)
    cuts = cuts.groupBy("k1", "k2").agg(F.collect_set(F.struct("begin", "end")).alias("cuts"))
    return apply_cuts(texts.join(cuts, ["k1", "k2"], "left"), length)


def without_repeated_passages(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; documents of which nothing is left go.

    What remains of a character that a cut divides is dropped. ``n_chars`` is counted
    anew if there is such a column. A null text stays null.
    """
    kept = remove_repeated_passages(docs, length).select("k1", "k2", "n_removed", "kept")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    keyed = docs.select(*others, F.col("text").isNull().alias("_null"), F.xxhash64(text).alias("_k1"), F.xxhash64(F.lit(1), text).alias("_k2"))
    joined = keyed.join(kept.toDF("_k1", "_k2", "_removed", "_kept"), ["_k1", "_k2"]).where("_removed = 0 OR length(_kept) > 0")
    # The replacement character marks half a character; it stays where nothing was cut.
    whole = F.when(F.col("_removed") > 0, F.translate(F.make_valid_utf8(F.col("_kept").cast("string")), "\ufffd", "")).otherwise(F.col("_kept").cast("string"))
    joined = joined.withColumn("text", F.when(~F.col("_null"), whole))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns])


def corpus_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how much of it repeats elsewhere, and a digest of what stays."""
    docs = table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kept = remove_repeated_passages(docs).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
    keyed = docs.select("doc_id", F.xxhash64("text").alias("k1"), F.xxhash64(F.lit(1), "text").alias("k2"))
    return keyed.join(kept, ["k1", "k2"]).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")

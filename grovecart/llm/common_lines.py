"""Removal of lines that many documents share, such as menus, notices and signatures.

How many documents hold each line is kept in an index of compact arrays: the distinct lines are dealt
over shards, and in each shard a minimal perfect hash gives every line a place in an array of
fingerprints and one of counts. Documents look their lines up there, so no line's text is ever shuffled
or joined. The index is a table, and can serve later documents too.

Documents ask in blocks of neighbours, and a block asks for each of its lines once. So a line that stands
in every document is asked for once in ``BLOCK_DOCS`` documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from grovecart.llm.perfect_hash import PerfectHash
from grovecart.session import reliable, table

#: Distinct lines of a shard, about; its arrays take nine bytes each.
SHARD_LINES = 1 << 17
BLOCK_DOCS = 1 << 10
#: A text is split this many bytes at a time, so that short lines don't fill the memory.
SPLIT_BYTES = 1 << 22
WHITE = b" \t\n\v\f\r"

INDEX = "shard bigint, sizes array<bigint>, bits binary, prints binary, docs binary"


def split_lines(text: bytes) -> Iterator[list[bytes]]:
    """The lines of a text, between line feeds, in lists of bounded size."""
    start = 0
    while start <= len(text):
        stop = text.find(b"\n", min(start + SPLIT_BYTES, len(text)))
        stop = len(text) if stop < 0 else stop
        yield text[start:stop].split(b"\n")
        start = stop + 1


def line_key(line: bytes) -> bytes | None:
    """What makes two lines the same: white space at the ends and the case of A-Z don't count. None if empty."""
    bare = line.strip(WHITE).lower()
    return xxh3_128_digest(bare) if bare else None


def halves(keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Both 64-bit halves of each 16-byte key."""
    values = np.frombuffer(b"".join(keys.to_pylist()), np.uint64).reshape(-1, 2)
    return values[:, 0], values[:, 1]


def numbered_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` stored as a struct ``doc`` beside its ``block``, which stays the same when a task is repeated."""
    at = F.shiftrightunsigned(F.monotonically_increasing_id(), BLOCK_DOCS.bit_length() - 1)
    return reliable(docs.select(at.alias("block"), F.struct("*").alias("doc")), "document-blocks")


def block_lines(blocks: DataFrame) -> DataFrame:
    """``block``, ``line`` (its key) and ``docs``, the block's documents with that line.

    A block that was read in parts has a row from each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        current = None

        def flush() -> pa.RecordBatch:
            columns = [pa.array([current] * len(held), pa.int64()), pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())]
            held.clear()
            return pa.RecordBatch.from_arrays(columns, ["block", "line", "docs"])

        for batch in batches:
            for block, text in zip(batch["block"].to_pylist(), batch["text"]):
                if held and (block != current or len(held) > SHARD_LINES):
                    yield flush()
                current = block
                keys = set()
                for lines in split_lines(text.as_py()):
                    keys.update(map(line_key, lines))
                held.update(keys - {None})
        if held:
            yield flush()

    text = F.coalesce(F.col("doc.text").cast("string"), F.lit("")).cast("binary")
    return blocks.select("block", text.alias("text")).mapInArrow(run, "block bigint, line binary, docs bigint")


def with_shard(lines: DataFrame, shards: int) -> DataFrame:
    return lines.withColumn("shard", F.pmod(F.xxhash64("line"), F.lit(shards)))


def index_lines(lines: DataFrame, shards: int) -> DataFrame:
    """The index over all distinct lines: one row of arrays for each shard."""

    def build(group: pa.Table) -> pa.Table:
        first, second = halves(group["line"])
        places = PerfectHash.build(first, second)
        at = places.places(first, second)
        prints, docs = np.zeros(len(at), np.uint32), np.zeros(len(at), np.uint32)
        prints[at] = second.astype(np.uint32)
        docs[at] = np.minimum(group["docs"].to_numpy(), np.iinfo(np.uint32).max)
        row = {
            "shard": group["shard"][0].as_py(),
            "sizes": places.sizes.tolist(),
            "bits": np.packbits(places.bits).tobytes(),
            "prints": prints.tobytes(),
            "docs": docs.tobytes(),
        }
        return pa.Table.from_pylist([row], pa.schema([("shard", pa.int64()), ("sizes", pa.list_(pa.int64())), *[(c, pa.binary()) for c in ("bits", "prints", "docs")]]))

    counted = with_shard(lines, shards).repartition("shard").groupBy("shard", "line").agg(F.sum("docs").alias("docs"))
    return counted.groupBy("shard").applyInArrow(build, INDEX)


class Shard:
    """The arrays of one index row, ready for lookups."""

    def __init__(self, row: dict):
        sizes = np.array(row["sizes"], np.int64)
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=int(sizes.sum())).astype(bool)
        self.hash = PerfectHash(sizes, bits)
        self.prints = np.frombuffer(row["prints"], np.uint32)
        self.docs = np.frombuffer(row["docs"], np.uint32)

    def documents(self, keys: pa.Array) -> np.ndarray:
        """How many documents hold each line; 0 for lines that the index doesn't know."""
        first, second = halves(keys)
        at = self.hash.places(first, second)
        known = (at >= 0) & (self.prints[at] == second.astype(np.uint32))
        return np.where(known, self.docs[at], 0)


def after_lookups(lookups: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """``lookup`` and ``row`` structs, dealt by ``key``; in each task a key's lookups come before its rows.

    Tasks can so read both sides as a stream, and never hold all rows of a key.
    """
    looked = lookups.select(key, F.lit(0).alias("turn"), F.struct("*").alias("lookup"))
    asked = rows.select(key, F.lit(1).alias("turn"), F.struct("*").alias("row"))
    both = looked.unionByName(asked, allowMissingColumns=True)
    return both.repartition(key).sortWithinPartitions(key, "turn").select("lookup", "row")


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last place (exclusive) of each run of equal values."""
    edges = np.flatnonzero(values[1:] != values[:-1]) + 1
    places = [0, *edges.tolist(), len(values)]
    return zip(places, places[1:]) if len(values) else iter(())


@dataclass
class LineIndex:
    """An index of lines, with the number of shards that its lines were dealt over."""

    table: DataFrame
    shards: int


def build_index(blocks: DataFrame) -> tuple[LineIndex, DataFrame]:
    """Index all lines of numbered documents; also returns the lines of each block."""
    lines = reliable(block_lines(blocks), "block-lines")
    shards = 1 + lines.count() // SHARD_LINES
    return LineIndex(reliable(index_lines(lines, shards), "line-index"), shards), lines


def common_lines(lines: DataFrame, index: LineIndex, min_docs: int) -> DataFrame:
    """``block`` and ``line`` for the lines that at least ``min_docs`` indexed documents hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = None, None
        for batch in batches:
            is_shard = batch["lookup"].is_valid().to_numpy(zero_copy_only=False)
            for first, last in runs(is_shard):
                if is_shard[first]:
                    row = batch["lookup"][last - 1].as_py()
                    number, shard = row["shard"], Shard(row)
                    continue
                asked = batch["row"].slice(first, last - first)
                # A shard of which the index has no line has no arrays either.
                own = asked.filter(pc.equal(asked.field("shard"), pa.scalar(number, pa.int64())))
                if len(own):
                    hit = pa.array(shard.documents(own.field("line")) >= min_docs)
                    yield pa.RecordBatch.from_arrays([own.field(c).filter(hit) for c in ("block", "line")], ["block", "line"])

    asked = with_shard(lines.select("block", "line"), index.shards)
    return after_lookups(index.table, asked, "shard").mapInArrow(run, "block bigint, line binary")


def drop_lines(blocks: DataFrame, common: DataFrame) -> DataFrame:
    """``doc``, ``n_lines``, ``n_dropped`` and the ``kept`` bytes of each document, less its block's common lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, gone = None, set()
        for batch in batches:
            is_line = batch["lookup"].is_valid().to_numpy(zero_copy_only=False)
            for first, last in runs(is_line):
                part = batch["lookup" if is_line[first] else "row"].slice(first, last - first)
                block = part.field("block").to_numpy()
                for start, stop in runs(block):
                    if block[start] != current:
                        current, gone = block[start], set()
                    if is_line[first]:
                        gone.update(part.field("line").slice(start, stop - start).to_pylist())
                        continue
                    docs = part.slice(start, stop - start)
                    found = [without_lines(text.as_py(), gone) for text in docs.field("text")]
                    columns = [pa.array(c, t) for c, t in zip(zip(*found), [pa.int64(), pa.int64(), pa.binary()])]
                    yield pa.RecordBatch.from_arrays([docs.field("doc"), *columns], ["doc", "n_lines", "n_dropped", "kept"])

    text = F.coalesce(F.col("doc.text").cast("string"), F.lit("")).cast("binary")
    asked = blocks.select("block", "doc", text.alias("text"))
    schema = StructType([blocks.schema["doc"]]).add("n_lines", "long").add("n_dropped", "long").add("kept", "binary")
    return after_lookups(common, asked, "block").mapInArrow(run, schema)


def without_lines(text: bytes, gone: set[bytes]) -> tuple[int, int, bytes]:
    """The number of lines, how many of them have a key in ``gone``, and the others joined."""
    total, kept = 0, []
    for lines in split_lines(text):
        total += len(lines)
        kept += [line for line in lines if line_key(line) not in gone] if gone else lines
    return total, total - len(kept), b"\n".join(kept)


def without_common_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """``docs`` without the lines that ``min_docs`` or more of its rows hold, in any of them.

    Lines are the same if they differ only in white space at their ends and in the case of A-Z.
    Empty lines always stay. Adds ``n_lines``, before the removal, and ``n_dropped``; columns of
    these names are replaced. A null text counts as one empty line and stays null. Each row is a
    document of its own, repeated rows too.
    """
    blocks = numbered_blocks(docs)
    index, lines = build_index(blocks)
    common = reliable(common_lines(lines, index, min_docs), "common-lines")
    found = drop_lines(blocks, common)
    text = F.when(F.col("doc.text").isNotNull(), F.col("kept").cast("string")).alias("text")
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    columns = [text if c == "text" else F.col("doc").getField(c).alias(c) for c in others]
    return found.select(*columns, "n_lines", "n_dropped")


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its lines ten documents share, and a digest of the others."""
    kept = without_common_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))

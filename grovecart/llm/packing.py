"""Packing documents into training sequences of even cost and little padding.

Documents are tokenized and cut into pieces that fill sequences of a fixed length.
The cost of a piece is taken as its length plus its length squared over a constant,
as for layers whose attention grows with the square. Pieces are placed from the most
costly down, each into the cheapest sequence that has room for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecart.llm.textblocks import Block, blocks
from grovecart.llm.tokens import encoder_for, tokenizer_path
from grovecart.session import table

SEQUENCE_TOKENS = 2048
#: Length at which the attention cost of a piece equals its other cost.
EVEN_LENGTH = 4096
END_ID = 1
SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)
#: Bytes of text that are packed together.
PACK_BYTES = 2 << 20


def place(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int]]:
    """Pack pieces into as few sequences as can hold them: (piece, start, length, sequence).

    Pieces longer than a sequence first fill whole ones. The rest go from the most
    costly down into the cheapest sequence with room; where none has room for all of
    a piece, it is cut to fill the emptiest. Several sequences can end up a little short, by
    less than ``capacity`` together.
    """
    placed, count = [], 0
    for piece in np.flatnonzero(lengths >= capacity):
        for start in range(0, int(lengths[piece]) - capacity + 1, capacity):
            placed.append((int(piece), start, capacity, count))
            count += 1
    rest = lengths % capacity
    room = np.full(-(-int(rest.sum()) // capacity), capacity)
    cost = np.zeros(len(room))
    for piece in np.argsort(-rest, kind="stable"):
        left = int(rest[piece])
        while left:
            fits = np.where(room >= left, cost, np.inf)
            to = int(fits.argmin())
            to = to if room[to] >= left else int(room.argmax())
            size = min(left, int(room[to]))
            placed.append((int(piece), int(lengths[piece]) - left, size, count + to))
            room[to] -= size
            cost[to] += size + size**2 / EVEN_LENGTH
            left -= size
    return placed


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Cut and pack the texts; one row for each piece, with its ids as little-endian 32-bit numbers.

    ``start`` counts the ids of its document before the piece, ``offset`` those of its
    sequence. Each task packs what it reads, a block of texts at a time, so nothing is
    shuffled. The sequences of a block lack fewer than ``capacity`` ids together. A null or empty text is one closing id. Repeated
    rows are packed as often as they come; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # a fixed vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value)
        sequence = TaskContext.get().partitionId() << 36
        kept: list[tuple] = []  # pieces of the sequence that is still short: (doc_id, start, ids, doc_tokens)

        def pieces(block: Block, doc_ids: list) -> list[tuple]:
            ids, ends = encoder.encode(block, end_id)
            cuts = [0, *ends.tolist()]
            return [(d, 0, ids[a:b], b - a) for d, a, b in zip(doc_ids, cuts, cuts[1:])]

        def packed(items: list[tuple], last: bool) -> pa.RecordBatch:
            nonlocal sequence, kept
            placed = place(np.array([len(x[2]) for x in items], np.int64), capacity)
            filled = np.bincount([p[3] for p in placed], [p[2] for p in placed]).astype(np.int64)
            short = -1 if last else next(iter(np.flatnonzero(filled < capacity)), -1)
            number = np.cumsum(np.arange(len(filled)) != short) - 1 + sequence
            used, rows, kept = np.zeros(len(filled), np.int64), [], []
            for piece, start, size, to in placed:
                doc_id, before, ids, total = items[piece]
                part = ids[start : start + size]
                if to == short:
                    kept.append((doc_id, before + start, part.copy(), total))
                else:
                    rows.append((doc_id, before + start, size, part.astype("<u4").tobytes(), total, int(number[to]), int(used[to])))
                    used[to] += size
            sequence += len(filled) - (short >= 0)
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            columns = zip(*rows) if rows else [[]] * 7
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        waiting, size = [], 0  # texts are tokenized in small blocks, and packed in larger ones
        for batch in batches:
            for block in blocks(batch["text"]):
                doc_ids = batch["doc_id"].slice(block.first, block.rows).to_pylist()
                waiting += pieces(block, doc_ids)
                size += len(block.data)
                if size >= PACK_BYTES:
                    yield packed([*kept, *waiting], False)
                    waiting, size = [], 0
        if kept or waiting:
            yield packed([*kept, *waiting], True)

    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS STRING) AS text").mapInArrow(run, SCHEMA)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens, with a checksum of each piece's ids.

    The tokenizer file defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    """
    docs = table(spark, tables_dir, "documents")
    return pack(docs, tokenizer_file or tokenizer_path()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

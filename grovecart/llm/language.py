"""Language identification by prediction with partial matching over bytes.

For each language, labelled texts give counts of which byte follows each context of
up to three bytes. The counts are frozen into the cost in bits of every byte in
every context: a byte not seen there pays an escape and is looked up in the next
shorter context. A text gets the language that would code it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecart.llm.learning import fold, sample_labelled
from grovecart.llm.textblocks import Block, blocks
from grovecart.session import table

UNKNOWN = "und"
#: Bytes of the longest context.
ORDER = 3


@dataclass
class ByteCosts:
    """What a language's learned texts say about the next byte, for contexts of one length.

    ``grams`` are the contexts with a byte that followed, as numbers in ascending order, and ``bits`` what
    that byte costs. ``contexts`` and ``escapes`` are the contexts alone and what any other byte costs there
    before it is looked up in the next shorter context.
    """

    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


def found_in(table_: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each key in an ascending table that isn't empty, and whether it is there."""
    at = np.minimum(np.searchsorted(table_, keys), len(table_) - 1)
    return at, table_[at] == keys


@dataclass
class ContextCosts:
    """The context trees of all languages; their size follows that of the texts they were learned from."""

    languages: list[str]
    orders: list[list[ByteCosts]]  # for each language, from the longest context to none

    def of_grams(self, grams: np.ndarray) -> np.ndarray:
        """Bits of the last byte of each gram after the bytes before it, for each language."""
        bits = np.zeros((len(grams), len(self.languages)), np.float32)
        for k, orders in enumerate(self.orders):
            left = np.arange(len(grams))
            for order, costs in zip(range(ORDER, -1, -1), orders):
                short = grams[left] & np.uint32((1 << 8 * (order + 1)) - 1)
                at, seen = found_in(costs.grams, short)
                bits[left[seen], k] += costs.bits[at[seen]]
                left, short = left[~seen], short[~seen]
                at, known = found_in(costs.contexts, short >> np.uint32(8))
                bits[left[known], k] += costs.escapes[at[known]]
            bits[left, k] += 8
        return bits

    def lengths(self, block: Block) -> np.ndarray:
        """Code length in bits of each text under each language."""
        data = block.data.astype(np.uint32)
        grams = data.copy()
        for k in range(1, ORDER + 1):
            before = np.concatenate([np.full(k, 10, np.uint32), data[:-k]])[: len(data)]
            # A text starts as if after line feeds, whatever stands before it in the block.
            for ahead in range(k - 1):
                before[np.minimum(block.starts + ahead, len(data) - 1)] = 10
            grams |= before << np.uint32(8 * k)
        distinct, which = np.unique(grams, return_inverse=True)
        cost = self.of_grams(distinct)[which]
        total = np.zeros((block.rows, len(self.languages)))
        full = block.ends > block.starts
        if full.any():
            edges = np.stack([block.starts[full], block.ends[full]], 1).ravel()
            total[full] = np.add.reduceat(cost, edges, axis=0, dtype=np.float64)[::2]
        return total


def byte_costs(grams: np.ndarray) -> ByteCosts:
    """Costs from all grams of a language's texts.

    The escape counts as often as there are distinct bytes after the context.
    """
    grams, counts = np.unique(grams, return_counts=True)
    contexts, first = np.unique(grams >> np.uint32(8), return_index=True)
    kinds = np.diff(np.append(first, len(grams)))
    total = np.add.reduceat(counts, first) + kinds
    bits = np.log2(np.repeat(total, kinds) / counts)
    return ByteCosts(grams, bits.astype(np.float32), contexts, np.log2(total / kinds).astype(np.float32))


def freeze(texts: pa.Array, labels: list[str]) -> ContextCosts:
    """Count contexts in the labelled texts and turn them into costs, one language at a time."""
    names, labels = sorted(set(labels)), np.array(labels, object)
    orders = []
    for name in names:
        own = texts.filter(pa.array(labels == name)).cast(pa.binary())
        data = np.frombuffer(b"".join(b"\n" * ORDER + text.as_py() + b"\n" for text in own), np.uint8).astype(np.uint32)
        grams = data[ORDER:].copy()
        for k in range(1, ORDER + 1):
            grams |= data[ORDER - k : -k] << np.uint32(8 * k)
        orders.append([byte_costs(grams & np.uint32((1 << 8 * (order + 1)) - 1)) for order in range(ORDER, -1, -1)])
    return ContextCosts(names, orders)


def train(docs: DataFrame, per_language: int = 400, max_chars: int = 50_000) -> ContextCosts | None:
    """Learn from at most ``per_language`` documents of each ``lang`` value; None without any."""
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    rows = sample_labelled(docs, labels, per_language, max_chars)
    found = rows.select(F.lower("text").alias("text"), "label").orderBy("label", F.xxhash64("text"), "text").toArrow()
    return freeze(found["text"].combine_chunks(), found["label"].to_pylist()) if len(found) else None


def identify(docs: DataFrame, costs: ContextCosts | None) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred``, ``lang_score`` and ``lang_bits`` for the column ``text``.

    ``lang_score`` is the share of the chosen language among all, each weighted by
    the probability it gives to the text. A null text, one without any letter, or
    any text when nothing was learned, gets ``und`` and 0. Of languages with equal
    cost the first by name is taken. ``lang_bits`` is what a byte of the text costs in
    the chosen language, null for ``und``; from 8 on, no language fits the text. Existing columns of those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(costs)  # no larger than the texts learned from, which train bounds
    results = ("lang_pred", "lang_score", "lang_bits")
    kept = [c for c in docs.columns if c not in results]
    plain = docs.select(*[F.col(f"`{c}`") for c in kept])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(len(kept))):
                letters = batch.column(len(kept) + 1).slice(block.first, block.rows).to_numpy(zero_copy_only=False)
                names, score, each = np.full(block.rows, UNKNOWN, object), np.zeros(block.rows), np.full(block.rows, np.nan)
                if shared.value is not None:
                    bits = shared.value.lengths(block)
                    share = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                    names = np.where(letters, np.array(shared.value.languages, object)[bits.argmin(1)], UNKNOWN)
                    score = np.where(letters, share, 0.0)
                    each = np.where(letters, bits.min(1) / np.maximum(block.ends - block.starts, 1), np.nan)
                own = [batch.column(k).slice(block.first, block.rows) for k in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*own, pa.array(names, pa.string()), pa.array(score), pa.array(each, from_pandas=True)], [*kept, *results])

    schema = plain.withColumns(dict(zip(results, (F.lit(""), F.lit(0.0), F.lit(None).cast("double"))))).schema
    folded = F.lower(F.col("text").cast("string"))
    has_letter = F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))
    return plain.select("*", folded.alias("_folded"), has_letter.alias("_letters")).mapInArrow(run, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; one fold of four is never learned from."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    found = identify(docs.select("doc_id", "text"), train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))

"""Quality classifier: gradient-boosted trees over statistics of a document.

Each text becomes a few ratios (repetition, symbols, case, word lengths ...). Trees
of fixed depth are grown on histograms of those ratios and stored as flat arrays,
so that a batch of documents goes down all trees at once by array lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecart.llm.learning import fold, sample_labelled
from grovecart.llm.measures import byte_counts, in_row, measure, range_counts, repeated
from grovecart.llm.textblocks import Block, blocks, sums
from grovecart.session import table

DEPTH = 4
BINS = 64


def statistics(block: Block) -> np.ndarray:
    """One row of ratios for each text; an empty text has zeros."""
    counts, words = measure(block)
    data, row, n = block.data, words["row"], block.rows
    size, n_words = np.maximum(block.ends - block.starts, 1), np.maximum(counts["n_words"], 1)
    length = words["end"] - words["start"]
    copies = repeated(in_row(words["hash"], row))[1]
    again = (words["hash"][1:] == words["hash"][:-1]) & (row[1:] == row[:-1])
    lead = (data & 0xC0) != 0x80
    other = byte_counts(block, bytes(range(128, 256)))
    last = data[words["end"] - 1] if len(row) else data[:0]
    return np.stack(
        [
            np.log1p(size),
            np.log1p(counts["n_words"]),
            counts["word_chars"] / n_words,
            counts["n_symbols"] / n_words,
            counts["n_repeat_words"] / n_words,
            counts["n_dup_lines"] / np.maximum(words["lines"], 1),
            words["lines"] / n_words,
            sums(copies, row, n) / n_words,
            np.bincount(row[1:][again], minlength=n) / n_words,
            np.sqrt(np.bincount(row, length.astype(float) ** 2, n) / n_words),
            sums(length == 1, row, n) / n_words,
            sums((last == 46) | (last == 33) | (last == 63), row, n) / n_words,
            byte_counts(block, bytes(range(65, 91))) / size,
            byte_counts(block, bytes(range(97, 123))) / size,
            byte_counts(block, b"0123456789") / size,
            byte_counts(block, b"!?") / size,
            byte_counts(block, b".,;:") / size,
            byte_counts(block, b"|<>{}[]=_/\\") / size,
            byte_counts(block, b" \t\r\n") / size,
            other / size,
            range_counts(lead, block.starts, block.ends) / size,
        ],
        1,
    )


@dataclass
class Forest:
    """Perfect trees of ``DEPTH`` levels in flat arrays: node i has children 2i+1 and 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), np.int64)
        for _ in range(DEPTH):
            value = np.take_along_axis(x, self.feature[trees, node], 1)
            node = 2 * node + 1 + (value > self.threshold[trees, node])
        total = self.start + self.leaf[trees, node - (2**DEPTH - 1)].sum(1)
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def grow(x: np.ndarray, labels: np.ndarray, trees: int = 80, rate: float = 0.15, ridge: float = 2.0) -> Forest:
    """Boost ``trees`` trees on the histograms of gradients; without rows every score is one half."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    inner, start = 2**DEPTH - 1, float(np.log(share / (1 - share)))
    forest = Forest(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    if not len(labels):
        return forest
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(x.shape[1])], 1)
    cells = binned + np.arange(x.shape[1]) * BINS
    margin = np.full(len(labels), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        first, second = p - labels, p * (1 - p)
        node = np.zeros(len(labels), np.int64)
        for level in range(DEPTH):
            width, base = 2**level, 2**level - 1
            at = ((node - base)[:, None] * (x.shape[1] * BINS) + cells).ravel()
            shape = (width, x.shape[1], BINS)
            g, h = (
                np.bincount(at, np.repeat(v, x.shape[1]), width * x.shape[1] * BINS).reshape(shape).cumsum(2)
                for v in (first, second)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            gain[(h < 1) | (all_h - h < 1)] = 0
            gain = gain[:, :, :-1].reshape(width, -1)
            best = gain.argmax(1)
            feature, cut = best // (BINS - 1), best % (BINS - 1)
            useful = gain.max(1) > 1e-6
            forest.feature[t, base : base + width] = feature
            forest.threshold[t, base : base + width] = np.where(useful, edges[cut, feature], np.inf)
            here = node - base
            right = useful[here] & (binned[np.arange(len(node)), feature[here]] > cut[here])
            node = 2 * node + 1 + right
        leaf = node - inner
        forest.leaf[t] = -rate * np.bincount(leaf, first, inner + 1) / (np.bincount(leaf, second, inner + 1) + ridge)
        margin += forest.leaf[t][leaf]
    return forest


def with_statistics(docs: DataFrame, passed: str, kind: str) -> DataFrame:
    """The column ``passed`` and the statistics of each text as an array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                values = pa.array(list(statistics(block)))
                yield pa.RecordBatch.from_arrays([batch[passed].slice(block.first, block.rows), values], [passed, "values"])

    return docs.select(passed, "text").mapInArrow(run, f"{passed} {kind}, values array<double>")


def train(docs: DataFrame, labels: DataFrame, per_label: int = 5000, max_chars: int = 200_000) -> Forest:
    """Grow trees on at most ``per_label`` documents of each quality label (1 good, 0 bad).

    Statistics are taken where the texts lie; only they reach the trainer.
    """
    rows = sample_labelled(docs, labels.selectExpr("doc_id", "int(quality) AS label"), per_label, max_chars)
    found = with_statistics(rows, "label", "int").orderBy("values", "label").toArrow()
    x = np.array(found["values"].to_pylist(), float) if len(found) else np.zeros((0, 1))
    return grow(x, found["label"].to_numpy().astype(np.int64))


def score(docs: DataFrame, forest: Forest) -> DataFrame:
    """``doc_id``, the probability of good quality, and the predicted label for every document.

    Null and empty texts are scored as texts without words. Repeated rows give
    repeated results. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(forest)  # a fixed number of nodes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                p = shared.value.score(statistics(block))
                values = [batch["doc_id"].slice(block.first, block.rows), pa.array(p), pa.array((p >= 0.5).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(values, ["doc_id", "score", "predicted"])

    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(
        run, "doc_id bigint, score double, predicted int"
    )


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; one fold of three is never learned from."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = fold("doc_id", 3) == 1
    return score(docs, train(docs, labels.where(~held_out))).select("doc_id", held_out.alias("held_out"), "score", "predicted")

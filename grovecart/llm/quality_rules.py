"""Quality rules: fixed text checks, then a calibrated n-gram classifier.

A text fails the base checks when it has under 20 words, or when over 30 % of its
words stand in 8-word passages that the text repeats. The others are judged by a
logistic regression over hashed words, word pairs and 4-byte character n-grams,
fitted on labelled documents. Its output is calibrated to a probability on rows
kept from the fit, and a document stays at or above ``KEEP_AT``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecart.llm.learning import sample_labelled
from grovecart.llm.measures import measure
from grovecart.llm.textblocks import Block, blocks, windows
from grovecart.session import table

BUCKETS = 1 << 17
KEEP_AT = 0.5
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, quality_probability double"
)


def ngrams(block: Block, words: dict[str, np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Bucket and row of every word, word pair and 4-byte n-gram, each kind in its own buckets."""
    pairs = windows(words["hash"], 2)
    within = words["row"][: len(pairs)] == words["row"][len(words["row"]) - len(pairs) :]
    data = block.data.astype(np.uint32)
    grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24 if len(data) > 3 else data[:0]
    grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(15)
    place = np.repeat(np.arange(block.rows), np.diff(np.append(block.starts - 1, len(data) - 1)))[: len(grams)]
    return [
        ((words["hash"] % BUCKETS).astype(np.int64), words["row"]),
        ((pairs[within] % BUCKETS).astype(np.int64) + BUCKETS, words["row"][: len(pairs)][within]),
        (grams.astype(np.int64) + 2 * BUCKETS, place),
    ]


@dataclass
class NgramModel:
    """Weights of the hashed n-grams, and the line that maps a score to log-odds."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, block: Block, words: dict[str, np.ndarray]) -> np.ndarray:
        """Sum over the kinds of n-gram of the mean weight of a text's n-grams."""
        total = np.zeros(block.rows)
        for bucket, row in ngrams(block, words):
            count = np.bincount(row, minlength=block.rows)
            total += np.bincount(row, self.weights[bucket], block.rows) / np.maximum(count, 1)
        return total

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -40, 40)))


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 60) -> NgramModel:
    """Fit on four of five rows by full-batch gradient steps; calibrate on the fifth.

    With no rows, or labels of one kind only, every text gets that kind's share
    (one half without rows).
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    if len(labels) < 10 or labels.min() == labels.max():
        return NgramModel(np.zeros(3 * BUCKETS, np.float32), 1.0, float(np.log(share / (1 - share))))
    bucket, row, value = [], [], []
    for block in blocks(texts):
        for b, r in ngrams(block, measure(block)[1]):
            size = np.maximum(np.bincount(r, minlength=block.rows), 1)
            cell, count = np.unique(r * (3 * BUCKETS) + b, return_counts=True)
            bucket.append(cell % (3 * BUCKETS))
            row.append(cell // (3 * BUCKETS) + block.first)
            value.append(count / size[cell // (3 * BUCKETS)])
    bucket, row, value = map(np.concatenate, (bucket, row, value))
    kept = np.arange(len(labels)) % 5 == 0
    balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9)) * ~kept
    weights, seen = np.zeros(3 * BUCKETS), np.full(3 * BUCKETS, 1e-12)
    for _ in range(steps):
        margin = np.bincount(row, weights[bucket] * value, len(labels))
        error = (1 / (1 + np.exp(-np.clip(margin, -40, 40))) - labels) * balance
        slope = np.bincount(bucket, error[row] * value, 3 * BUCKETS) / len(labels) + 1e-7 * weights
        seen += slope**2
        weights -= 0.5 * slope / np.sqrt(seen)
    margin = np.bincount(row, weights[bucket] * value, len(labels))[kept]
    slope, offset = calibrate(margin, labels[kept])
    return NgramModel(weights.astype(np.float32), slope, offset)


def calibrate(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the labels, by Newton steps."""
    x = np.stack([margins, np.ones(len(margins))], 1)
    goal = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    line = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -40, 40)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        line -= np.clip(np.linalg.solve(bend, x.T @ (p - goal) + 1e-3 * (line - [1.0, 0.0])), -2, 2)
    return max(float(line[0]), 1e-3), float(line[1])


def train(docs: DataFrame, labels: DataFrame, per_label: int = 1500, max_chars: int = 50_000) -> NgramModel:
    """Fit on at most ``per_label`` documents of each quality label (1 good, 0 bad)."""
    rows = sample_labelled(docs, labels.selectExpr("doc_id", "int(quality) AS label"), per_label, max_chars)
    found = rows.orderBy(F.xxhash64("text"), "text").toArrow()
    return fit(found["text"].combine_chunks(), found["label"].to_numpy().astype(np.int64))


def judge(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Counts, base checks and verdict for every document, from ``doc_id`` and ``text``.

    A null or empty text has no words and fails the base checks. Repeated rows give
    repeated results. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                counts, words = measure(block)
                failed = (counts["n_words"] < MIN_WORDS) | (
                    100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
                )
                quality = shared.value.probability(shared.value.margins(block, words))
                ids = batch["doc_id"].slice(block.first, block.rows)
                values = [ids, *counts.values(), failed, ~failed & (quality >= KEEP_AT), quality]
                yield pa.RecordBatch.from_arrays(
                    [v if isinstance(v, pa.Array) else pa.array(v) for v in values],
                    ["doc_id", *counts, "base_failed", "kept", "quality_probability"],
                )

    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(run, SCHEMA)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, learned from the ``labels`` table."""
    docs = table(spark, tables_dir, "documents")
    return judge(docs, train(docs, table(spark, tables_dir, "labels")))

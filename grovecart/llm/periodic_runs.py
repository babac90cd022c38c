"""Stretches of a text that repeat the same few words over and over.

A run is a maximal stretch of words that repeats with some smallest period, four times or more. Trying
every period at every place would take a text's length squared. Instead a few places are chosen by
hashes, in such a way that equal surroundings choose equal places (a string synchronising set). At
scale t a place is chosen by the 2t words after it, and every t words hold one. A run whose period lies
between t and 2t then holds a chosen place and the same place one period later, so the nearest chosen
places with equal surroundings propose its period, and comparing both ways from there finds its ends.
Scales double from 4 on.

Stretches of much shorter period have too many equal surroundings to choose from and are left out of a
scale: they were found at smaller ones, and periods under 4 by comparing neighbours directly. Words are
compared by 64-bit hashes. All texts of a block are searched together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from grovecart.llm.textblocks import blocks, mix

#: How often a run repeats its period, at least.
REPEATS = 4
SHORTEST_RUN = 6
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.iinfo(np.uint64).max
RUN_FIELDS = ("start", "length", "period")


def stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place (exclusive) of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], same.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def close_runs(words: np.ndarray) -> list[np.ndarray]:
    """Start, end and period of the runs with periods 1 to 3."""
    found = []
    for period in (1, 2, 3):
        start, end = stretches(words[period:] == words[:-period])
        end = end + period
        long = end - start >= REPEATS * period
        start, end = start[long], end[long]
        # A run of period 2 or 3 whose first words are all the same has period 1.
        own = np.zeros(len(start), bool)
        for k in range(1, period):
            own |= words[start] != words[start + k]
        if period > 1:
            start, end = start[own], end[own]
        found.append(np.stack([start, end, np.full(len(start), period)], 1))
    return found


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    padded = np.full(-(-len(values) // width) * width, _NONE)
    padded[: len(values)] = values
    parts = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(parts, 1).ravel()
    behind = np.minimum.accumulate(parts[:, ::-1], 1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : len(values)])


def synchronised(ids: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """The chosen places: where the least hash of ``scale`` words comes first or last in its window.

    ``ids`` holds the hash of the ``scale`` words from each place on. Words inside a run with a
    period of up to a quarter of the scale don't count.
    """
    start, end, period = runs.T
    inside = (end - start >= scale) & (REPEATS * period <= scale)
    change = np.zeros(len(ids) + 1, np.int64)
    np.add.at(change, start[inside], 1)
    np.add.at(change, end[inside] - scale + 1, -1)
    ids = np.where(np.cumsum(change[:-1]) > 0, _NONE, ids)
    least = window_minima(ids, scale + 1)
    return np.flatnonzero((least != _NONE) & ((ids[:-scale] == least) | (ids[scale:] == least)))


class Comparer:
    """Tells how far a sequence agrees from two places on, by hashes of its prefixes."""

    def __init__(self, words: np.ndarray):
        factors = np.full(len(words) + 1, _BASE)
        factors[0] = 1
        self.powers = np.multiply.accumulate(factors)
        self.prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * self.powers[:-1], dtype=np.uint64)])

    def agree(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """For each pair ``a < b``, how many words agree ahead (``step`` 1) or behind (-1)."""
        shift = self.powers[b - a]
        low = np.zeros(len(a), np.int64)
        high = len(self.prefix) - 1 - b if step > 0 else a.copy()
        while (low < high).any():
            half = (low + high + 1) >> 1
            one, two = self.prefix[a + step * half] - self.prefix[a], self.prefix[b + step * half] - self.prefix[b]
            same = one * shift == two
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Start, end and smallest period of every run, by start and period.

    ``words`` are hashes; ``longest`` is the length of the longest text in them.
    """
    if len(words) < 4:
        return np.zeros((0, 3), np.int64)
    runs, comparer = np.concatenate(close_runs(words)), None
    ids, scale = words, 1
    while REPEATS * scale <= longest:
        wider = mix(ids[:-scale] * _BASE + ids[scale:])
        if scale >= 4:
            at = synchronised(ids, scale, runs)
            at = at[at < len(wider)]
            order = np.argsort(wider[at], kind="stable")
            at = at[order]
            gap = at[1:] - at[:-1]
            near = (wider[at[1:]] == wider[at[:-1]]) & (gap >= scale) & (gap < 2 * scale)
            a, b = at[:-1][near], at[1:][near]
            if len(a):
                comparer = comparer or Comparer(words)
                start, end = a - comparer.agree(a, b, -1), b + comparer.agree(a, b, 1)
                found = np.stack([start, end, b - a], 1)
                runs = np.concatenate([runs, np.unique(found[end - start >= REPEATS * (b - a)], axis=0)])
        ids, scale = wider, 2 * scale
    runs = runs[runs[:, 1] - runs[:, 0] >= SHORTEST_RUN]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with each run in ``text`` cut to its first period, and the ``runs`` as they were found.

    A run repeats its smallest period at least four times and has six words or more; ``start`` counts
    words from 0. Words are separated by white space, and those that stay are joined by one space. A
    word goes if any run holds it beyond that run's first period. A null text has no words and stays
    null. A column ``runs`` of ``docs`` is replaced; all others stay.
    """
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != "runs"])
    text_at = docs.columns.index("text")
    numbered = docs.withColumn("text", F.col("text").cast("string").cast("binary")).toDF(*[f"c{k}" for k in range(len(docs.columns))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_at)
            for block in blocks(texts):
                start, end = block.words()
                sizes = np.bincount(block.row_of(start), minlength=block.rows)
                # A mark of its own after each text keeps runs from crossing into the next.
                words = np.zeros(len(start) + block.rows, np.uint64)
                marks = np.cumsum(sizes + 1) - 1
                is_word = np.ones(len(words), bool)
                is_word[marks] = False
                words[is_word] = block.hashes(start, end)
                words[marks] = mix(np.arange(1, block.rows + 1, dtype=np.uint64))
                found = find_runs(words, int(sizes.max()))
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, found[:, 0] + found[:, 2], 1)
                np.add.at(change, found[:, 1], -1)
                stays = np.cumsum(change[:-1]) == 0
                owner = np.searchsorted(marks, found[:, 0])
                first = marks - sizes
                own = texts.slice(block.first, block.rows)
                kept, runs = [], []
                for k, text in enumerate(own):
                    of = found[np.searchsorted(owner, k) : np.searchsorted(owner, k, side="right")]
                    runs.append([{"start": s - first[k], "length": e - s, "period": p} for s, e, p in of.tolist()])
                    parts = (text.as_py() or b"").split()
                    if len(of):
                        parts = compress(parts, stays[first[k] : marks[k]].tolist())
                    kept.append(b" ".join(parts) if text.is_valid else None)
                columns = [c.slice(block.first, block.rows) for c in batch.columns]
                columns[text_at] = pa.array(kept, pa.binary())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(runs, pa.list_(pa.struct([(c, pa.int64()) for c in RUN_FIELDS])))], [*batch.schema.names, "runs"])

    run_type = StructType([StructField(c, LongType()) for c in RUN_FIELDS])
    schema = StructType([*numbered.schema.fields, StructField("runs", ArrayType(run_type))])
    found = numbered.mapInArrow(run, schema).toDF(*docs.columns, "runs")
    return found.withColumn("text", F.col("text").cast("string"))

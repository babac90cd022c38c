"""Counts that describe a text: words, symbols, repeated lines and repeated passages.

Words are runs of characters other than space and the controls from tab to
carriage return. A null text has no words. Every count covers the whole text.
"""

from __future__ import annotations

import numpy as np

from grovecart.llm.textblocks import Block, mix, sums, windows

SYMBOLS = b"#*$%&|<>"
#: A passage of this many words that comes twice in a text counts as repeated.
PASSAGE_WORDS = 8


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per key: does it occur more than once; is it a later copy of an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    more, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    more[order[:-1][same]] = True
    return more | later, later


def in_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within the same row."""
    return mix(hashes + rows.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))


def byte_counts(block: Block, chars: bytes) -> np.ndarray:
    """How often any of these single-byte characters occurs in each row."""
    chosen = np.zeros(256, bool)
    chosen[list(chars)] = True
    return range_counts(chosen[block.data], block.starts, block.ends)


def range_counts(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of set flags in each range."""
    prefix = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=prefix[1:])
    return prefix[ends] - prefix[starts]


def measure(block: Block) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """The counts per row, and the words they were taken from (start, end, hash, row)."""
    n, data = block.rows, block.data
    start, end = block.words()
    row, hashes = block.row_of(start), block.hashes(start, end)
    lead = (data & 0xC0) != 0x80  # the first byte of each character

    breaks = np.flatnonzero(data == 10)
    line_start, line_end = breaks[:-1] + 1, breaks[1:]
    worded = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_start, line_end = line_start[worded], line_end[worded]
    line_row = block.row_of(line_start)
    copied = repeated(in_row(block.hashes(line_start, line_end), line_row))[1]

    passage = windows(hashes, PASSAGE_WORDS)
    whole = row[: len(passage)] == row[len(row) - len(passage) :]
    first = np.flatnonzero(whole)
    first = first[repeated(in_row(passage[first], row[first]))[0]]
    cover = np.zeros(len(start) + 1, np.int64)
    np.add.at(cover, first, 1)
    np.add.at(cover, first + PASSAGE_WORDS, -1)
    counts = {
        "n_words": np.bincount(row, minlength=n),
        "word_chars": sums(range_counts(lead, start, end), row, n),
        "n_symbols": byte_counts(block, SYMBOLS),
        "n_dup_lines": sums(copied, line_row, n),
        "n_repeat_words": sums(np.cumsum(cover[:-1]) > 0, row, n),
    }
    return counts, {"start": start, "end": end, "hash": hashes, "row": row, "lines": np.bincount(line_row, minlength=n)}

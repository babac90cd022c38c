"""Whole texts as byte blocks, with words and hashes found by numpy.

Operators that read every character of every document work on blocks: the texts
of some rows joined into one byte array, so that words, hashes and counts come
from a few array operations instead of a Python loop. A block holds about
``BLOCK_BYTES`` bytes, or a single longer text, which bounds a task's memory
whatever the batch size is. Texts are never shortened.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

#: Odd multiplier of the polynomial hash, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Space and the controls from tab to carriage return.
WHITESPACE = np.zeros(256, bool)
WHITESPACE[[32, *range(9, 14)]] = True
#: Digits, letters and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base``; the table grows and is kept by the process."""
    table = _powers[base]
    if len(table) < size:
        factors = np.full(1 << (size - 1).bit_length(), base, np.uint64)
        factors[0] = 1
        table = np.multiply.accumulate(factors)
        if size <= 2 * BLOCK_BYTES:  # larger ones would stay in memory for a single long text
            _powers[base] = table
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finalizer)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Block:
    """Texts ``first`` to ``first + len(starts)`` of a batch, each between line feeds in ``data``."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.starts)

    def words(self, inside: np.ndarray = WHITESPACE, outside: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each maximal run of bytes in (or with ``outside`` not in) the class."""
        member = inside[self.data] ^ outside
        edges = np.flatnonzero(member[1:] != member[:-1]) + 1
        return edges[::2], edges[1::2]

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """The row, counted within the block, that holds each position (ascending)."""
        counts = np.diff(np.searchsorted(positions, np.append(self.starts, len(self.data))))
        return np.repeat(np.arange(self.rows), counts)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range."""
        prefix = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(self.data)), out=prefix[1:])
        return mix((prefix[ends] - prefix[starts]) * _power(_INVERSE, len(self.data))[starts])


def blocks(texts: pa.Array, lower: bool = False, most: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts into blocks; a null counts as an empty text.

    Memory that Arrow keeps from earlier columns is given back first, as workers live on
    between tasks and share their executor's memory.
    """
    pa.default_memory_pool().release_unused()
    values = texts.cast(pa.large_binary()).fill_null(b"")
    sizes = np.diff(np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1])
    first = 0
    while first < len(values):
        fit = int(np.searchsorted(np.cumsum(sizes[first : first + (1 << 14)]), most, side="right"))
        last = min(len(values), first + max(1, fit))
        joined = b"\n".join([b"", *values[first:last].to_pylist(), b""])
        data = np.frombuffer(joined, np.uint8)
        ends = np.cumsum(sizes[first:last] + 1)
        yield Block(first, LOWER[data] if lower else data, ends - sizes[first:last], ends)
        first = last


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive hashes, in order."""
    size = max(0, len(hashes) - width + 1)
    total = np.zeros(size, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[k : k + size]
    return mix(total)


def sums(values: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum of the values of each row, as whole numbers."""
    return np.bincount(rows, weights=values, minlength=size).astype(np.int64)

"""A minimal perfect hash: the places 0 to n-1 for n keys, in under four bits a key.

Keys are dealt over a bit array twice their number. A key that falls on a bit alone sets it; those
that meet go on to a smaller array, and so on until none is left. A key's place is the number of bits
set before its own. Keys are two 64-bit hashes each; keys that were not built in get some place or none.
"""

from __future__ import annotations

import numpy as np

from grovecart.llm.textblocks import mix

BITS_PER_KEY = 2
_STEP = 0x9E3779B97F4A7C15


def _dealt(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level + 1) * _STEP % (1 << 64))
    return (mix(mix(first ^ seed) ^ second) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Places of distinct keys; ``sizes`` and ``bits`` are all there is to store."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self._set_before = np.concatenate([[0], np.cumsum(bits, dtype=np.int64)])

    @classmethod
    def build(cls, first: np.ndarray, second: np.ndarray) -> "PerfectHash":
        """Build for the distinct keys ``(first[k], second[k])``."""
        sizes, bits = [], [np.zeros(0, bool)]
        while len(first):
            size = BITS_PER_KEY * len(first)
            at = _dealt(first, second, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            bits.append(alone)
            left = ~alone[at]
            first, second = first[left], second[left]
        return cls(np.array(sizes, np.int64), np.concatenate(bits))

    def places(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Each key's place; -1 for some of the keys that were not built in."""
        found = np.full(len(first), -1, np.int64)
        left, start = np.arange(len(first)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = start + _dealt(first[left], second[left], level, size)
            hit = self.bits[at]
            found[left[hit]] = self._set_before[at[hit]]
            left, start = left[~hit], start + size
        return found

"""Finding equal strings by deep-shallow suffix sorting, for many groups at a time.

Suffixes are sorted by multikey quicksort to a shallow depth, eight bytes being one
character. Groups that are still equal there mostly share long prefixes, which
comparing again and again would make slow. They are ordered by blind tries: a node
only knows how far its suffixes agree and by which byte they part there. The tries of
all groups grow together, one level at a time, so each step is an array operation.
"""

from __future__ import annotations

import numpy as np

SHALLOW_BYTES = 16


def characters(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    found = np.zeros(len(data), np.uint64)
    for k in range(8):
        found = found << np.uint64(8) | padded[k : k + len(data)]
    return found


def regroup(group: np.ndarray, by: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split groups by a value: the order that sorts them, and new numbers without single members."""
    order = np.lexsort((by, group))
    group, by = group[order], by[order]
    new = np.ones(len(group), bool)
    new[1:] = (group[1:] != group[:-1]) | (by[1:] != by[:-1])
    alone = new & np.append(new[1:], True)
    return order[~alone], np.cumsum(new)[~alone]


def common_prefix(chars: np.ndarray, a: np.ndarray, b: np.ndarray, length: int, known: np.ndarray) -> np.ndarray:
    """For each pair of positions, how many bytes agree, ``known`` ones at least; ``length`` at most."""
    agreed = np.full(len(a), length)
    left = np.flatnonzero(known < length)
    depth = known[left]
    while len(left):
        differ = chars[a[left] + depth] ^ chars[b[left] + depth]
        parted = differ != 0
        if parted.any():
            bytes_ = differ[parted].astype(">u8").view(np.uint8).reshape(-1, 8)
            agreed[left[parted]] = np.minimum(depth[parted] + (bytes_ != 0).argmax(1), length)
        more = ~parted & (depth + 8 < length)
        left, depth = left[more], depth[more] + 8
    return agreed


def repeated_strings(data: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Whether each start's first ``length`` bytes also follow another start of its group.

    Returns 0 where they don't, else the number of the set of equal strings, from 1.
    Every start has ``length`` bytes after it.
    """
    chars, found = characters(data), np.zeros(len(starts), np.int64)
    shallow, sets = min(SHALLOW_BYTES, length - length % 8), 0
    index, group = regroup(group, np.zeros(len(starts), np.uint64))
    for depth in range(0, shallow, 8):
        kept, group = regroup(group, chars[starts[index] + depth])
        index = index[kept]
    known = np.full(len(index), shallow)  # bytes that each start shares with all of its group
    while len(index):
        first = np.flatnonzero(np.diff(group, prepend=-1))
        size = np.diff(np.append(first, len(group)))
        at = starts[index]
        agreed = common_prefix(chars, at, np.repeat(at[first], size), length, known)
        parts_at = np.minimum.reduceat(agreed, first)
        number = np.where(parts_at == length, np.cumsum(parts_at == length) + sets, 0)
        sets = max(sets, int(number.max()))
        found[index] = np.repeat(number, size)
        open_ = np.repeat(parts_at < length, size)
        index, group = index[open_], group[open_]
        known = np.repeat(parts_at, size)[open_]
        kept, group = regroup(group, data[starts[index] + known])
        index, known = index[kept], known[kept] + 1
    return found

"""The suffix sort against a dictionary of the strings themselves."""

import collections

import numpy as np
import pytest

from grovecart.llm.suffix_sort import repeated_strings


@pytest.mark.parametrize("length", [5, 8, 20, 33, 200])
@pytest.mark.parametrize("letters", [1, 2, 4])
def test_finds_exactly_the_equal_strings_of_a_group(length, letters):
    random = np.random.default_rng(0)
    data = random.integers(97, 97 + letters, 400 + length).astype(np.uint8)
    data[150:270] = data[:120]
    starts = np.arange(len(data) - length + 1)
    group = random.integers(0, 3, len(starts))
    found = repeated_strings(data, starts, group, length)
    same = collections.defaultdict(list)
    for start, own in zip(starts, group, strict=True):
        same[own, data[start : start + length].tobytes()].append(start)
    more = [v for v in same.values() if len(v) > 1]
    assert set(np.flatnonzero(found)) == {k for v in more for k in v}
    assert [len(set(found[v])) for v in more] == [1] * len(more)
    assert len(set(found[found > 0])) == len(more)


def test_no_strings():
    assert len(repeated_strings(np.zeros(0, np.uint8), np.zeros(0, int), np.zeros(0, int), 200)) == 0

"""Periodic stretches of words, against a search of every period, on small made-up rows."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grovecart.llm import periodic_runs
from grovecart.llm.textblocks import mix


def plain_runs(words):
    """Every run as (start, length, period), by trying all periods; longer ones of the same stretch are left out."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    # The same stretch has multiples of its period too; they would be listed with a later period.
    return sorted((s, n, p) for (s, n), p in found.items())


def hashed(words):
    return mix(np.array(words, np.uint64) + np.uint64(1000))


def numpy_runs(words):
    return [(s, e - s, p) for s, e, p in periodic_runs.find_runs(hashed(words), len(words)).tolist()]


def periodic_words(seed):
    """Made-up words with runs of many periods, some inside others."""
    rng = random.Random(seed)
    words = []
    for _ in range(rng.randint(1, 8)):
        unit = [rng.randint(0, rng.choice([1, 2, 30])) for _ in range(rng.randint(1, 40))]
        if rng.random() < 0.4:
            unit = unit * rng.randint(2, 5) + [rng.randint(0, 3)]
        words += (unit * 7)[: rng.randint(1, 7 * len(unit))]
    return words


@pytest.mark.parametrize("seed", range(250))
def test_runs_equal_a_search_of_all_periods(seed):
    words = periodic_words(seed)
    assert numpy_runs(words) == plain_runs(words)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 1), max_size=120))
def test_runs_of_two_words_equal_a_search_of_all_periods(words):
    assert numpy_runs(words) == plain_runs(words)


def test_texts_lose_all_but_the_first_period(spark):
    song = "la la la la la la la " + "one two  three four\tfive " * 9 + "end"
    long = " ".join(f"w{k % 700}" for k in range(9000))
    texts = [None, "", " \n", "a b a b a b a", "a a a a a", "a b a b a b a b", song, song, "É É É É É É", long, "x y z " * 2]
    docs = spark.createDataFrame([(k, t, "own", 1) for k, t in enumerate(texts)], "id int, text string, c0 string, runs int")
    rows = periodic_runs.collapse_runs(docs).orderBy("id").collect()
    assert rows[0].asDict() == {"id": 0, "text": None, "c0": "own", "runs": []}
    for text, row in zip(texts, rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, 9000, 700)]
        assert [tuple(r) for r in row.runs] == runs
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert (row.text or "") == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert rows[6].text == "la one two three four five end"


def test_an_empty_table_gives_an_empty_table(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "text string")).collect() == []

"""Shared beginnings of conversations, against a plain trie, on small made-up turns."""

import hashlib
import random

import pytest

from grovecart.llm import prefix_trie
from grovecart.llm.spilling_queue import SpillingQueue


def plain_trie(convs):
    """Rows of the trie of ``{conv_id: [(role, text), ...]}``."""
    members = {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, ids in members.items():
        below = [m for m in members if m[: len(node)] == node]
        leaves = [m for m in below if not any(x[:-1] == m and x for x in members)]
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(node))
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(1 for x in members if x and x[:-1] == node),
            len(leaves), sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=repr)


def turns_of(spark, convs):
    rows = [(c, None if k == 0 else k, *turn, "own") for c, turns in convs.items() for k, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, node string")


def found(spark, convs):
    ids = spark.createDataFrame([(c,) for c in convs] * 2, "conv_id bigint")
    return sorted((tuple(r)[:8] for r in prefix_trie.prefix_trie(turns_of(spark, convs), ids).collect()), key=repr)


def made_up(seed, size, turns=6):
    rng = random.Random(seed)
    return {c * 3 - 40: [("user", rng.choice(["a", "é", "", "hello"])) for _ in range(rng.randint(0, turns))] for c in range(size)}


@pytest.mark.parametrize(("digits", "waiting"), [(10, 100), (1, 1), (2, 3)])
def test_totals_equal_a_plain_trie_at_every_size_of_shard(spark, monkeypatch, digits, waiting):
    monkeypatch.setattr(prefix_trie, "LEVEL_DIGITS", digits)
    monkeypatch.setattr(prefix_trie, "WAITING", waiting)
    monkeypatch.setattr(prefix_trie, "JOINED_IDS", 2)
    convs = made_up(digits, 90) | {1000: [("system", "x")] * 40, 1001: [("system", "x")] * 40}
    assert found(spark, convs) == plain_trie(convs)


def test_nulls_are_empty_texts_and_rows_without_id_are_left_out(spark):
    rows = [(1, 1, None, None), (2, 1, "", ""), (None, 1, "user", "x"), (2, 2, "user", None)]
    trie = prefix_trie.prefix_trie(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in trie.orderBy("depth").collect()] == [(1, 0, 2, 1), (1, 1, 2, 1), (2, 2, 1, 1)]


def test_an_empty_table_gives_an_empty_table(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert prefix_trie.prefix_trie(none).collect() == []


def test_the_queue_returns_spilled_items_in_order():
    rng = random.Random(3)
    queue, expected = SpillingQueue(most=7), []
    for place in range(200):
        for _ in range(rng.randint(0, 4)):
            item = ((place + rng.randint(1, 30),), rng.random())
            queue.push(item)
            expected.append(item)
        due = [x for x in expected if x[0] == (place,)]
        assert sorted(queue.take((place,))) == sorted(due)
        expected = [x for x in expected if x not in due]
        assert len(queue.held) <= 7
    assert bool(queue) == bool(expected)

"""Basket scanning, mining and both rule routes on small baskets with known answers."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from grovecart.operators import itemsets as fim
from grovecart.operators import rules as rr
from grovecart.sources.text import read_baskets
from tests.lines import plain_lines

SMALL_BASKETS = ["a b c", "a b c", "a b c d", "a b", "a b", "a c", "a d", "b d", "c d", "e"]


def _sets(df):
    return {tuple(r["items"]): r["freq"] for r in df.collect()}


def test_small_baskets_itemsets(spark):
    mined = fim.frequent_itemsets(read_baskets(plain_lines(spark, SMALL_BASKETS)), 0.3, 4)
    assert _sets(mined.itemsets) == {
        ("a",): 7, ("b",): 6, ("c",): 5, ("d",): 4,
        ("a", "b"): 5, ("a", "c"): 4, ("b", "c"): 3, ("a", "b", "c"): 3,
    }


def test_small_baskets_rules_both_routes(spark):
    mined = fim.frequent_itemsets(read_baskets(plain_lines(spark, SMALL_BASKETS)), 0.3, 4)
    lib = fim.association_rules(mined, 0.6)
    got = {(tuple(r.antecedent), tuple(r.consequent)): r.confidence for r in lib.collect()}
    want = {
        (("a",), ("b",)): 5 / 7, (("b",), ("a",)): 5 / 6, (("c",), ("a",)): 4 / 5,
        (("c",), ("b",)): 3 / 5, (("a", "b"), ("c",)): 3 / 5, (("a", "c"), ("b",)): 3 / 4,
        (("b", "c"), ("a",)): 1.0,
    }
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
    joined = rr.rules_by_join(mined.itemsets, 0.6)
    assert rr.rule_route_agreement(lib, joined).count() == 0
    counts = rr.rule_stage_counts(mined.itemsets, 0.6).first()
    assert (counts.candidates, counts.itemsets, counts.scored_rules, counts.kept_rules) == (9, 8, 9, 7)


def test_rule_measures(spark):
    mined = fim.frequent_itemsets(read_baskets(plain_lines(spark, SMALL_BASKETS)), 0.3, 4)
    r = {
        (tuple(x.antecedent), tuple(x.consequent)): x
        for x in fim.association_rules(mined, 0.6).collect()
    }[(("a",), ("b",))]
    assert r.freq_union == 5
    assert r.support == 5 / 10
    assert r.lift == (5 / 7) * 10 / 6


def test_dirty_lines(spark):
    # Made-up lines: a repeat, a double space, a tab, empty and null lines, case.
    lines = ["x x y", "x  y", "x\ty", "", None, "  ", "X y"]
    got = {r.line_id: r["items"] for r in read_baskets(plain_lines(spark, lines)).collect()}
    assert got == {1: ["x", "y"], 2: ["x", "y"], 3: ["x\ty"], 4: [], 6: [], 7: ["X", "y"]}


def test_empty_baskets_count_null_ones_do_not(spark):
    lines = ["a"] * 7 + [""] * 93 + [None] * 50
    mined = fim.frequent_itemsets(read_baskets(plain_lines(spark, lines)), 0.05, 2)
    assert mined.n_baskets == 100
    assert _sets(mined.itemsets) == {("a",): 7}


def test_support_threshold_in_double(spark):
    # 0.07 * 100 is slightly above 7 in double precision, so 7 of 100 is not frequent.
    assert 0.07 * 100 > 7
    lines = ["a"] * 7 + ["b"] * 93
    mined = fim.frequent_itemsets(read_baskets(plain_lines(spark, lines)), 0.07, 2)
    assert ("a",) not in _sets(mined.itemsets)


def _brute_force(baskets, min_support):
    n = len(baskets)
    need = math.ceil(min_support * n)
    items = sorted({i for b in baskets for i in b})
    out = {}
    for k in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, k):
            c = sum(1 for b in baskets if set(combo) <= b)
            if c >= need:
                out[combo] = c
                found = True
        if not found:
            break
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_itemsets_equal_brute_force(spark, seed):
    rnd = random.Random(seed)
    baskets = [set(rnd.sample("abcdefg", rnd.randint(0, 5))) for _ in range(60)]
    lines = [" ".join(sorted(b)) for b in baskets]
    mined = fim.frequent_itemsets(read_baskets(plain_lines(spark, lines)), 0.15, 3)
    assert _sets(mined.itemsets) == _brute_force(baskets, 0.15)


def test_baskets_from_rows_keep_empty_keys(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "b")], "k long, item string")
    got = {r.k: r["items"] for r in fim.baskets_from_rows(rows, ["k"], "item").collect()}
    assert got == {1: ["a"], 2: [], 3: ["b"]}


def test_candidates_law(spark):
    mined = fim.frequent_itemsets(read_baskets(plain_lines(spark, SMALL_BASKETS)), 0.3, 4)
    expected = mined.itemsets.where(F.size("items") > 1).agg(F.sum(F.size("items"))).first()[0]
    assert rr.rule_candidates(mined.itemsets).count() == expected


def test_pruned_baskets_mine_the_same_itemsets(spark):
    rnd = random.Random(7)
    rows = []
    for key in range(200):
        for _ in range(rnd.randint(0, 6)):
            rows.append((key, rnd.choice("abcdefghij")))
    # One hot key holds every item, many times over, as a shared card would.
    rows += [(999, x) for x in "abcdefghijklmnopqrstuvwxyz" * 40]
    rows += [(500, None)]
    df = spark.createDataFrame(rows, "k long, item string")
    full = fim.frequent_itemsets(fim.baskets_from_rows(df, ["k"], "item"), 0.1, 4)
    pruned = fim.frequent_itemsets(fim.baskets_of_frequent_items(df, ["k"], "item", 0.1), 0.1, 4)
    assert full.n_baskets == pruned.n_baskets
    assert _sets(full.itemsets) == _sets(pruned.itemsets)


def test_rerun_replaces_written_tables(spark, sf0001, scratch):
    import os

    from grovecart.plans import baskets

    sets, rules = os.path.join(scratch, "sets"), os.path.join(scratch, "rules")
    first = baskets.basket_file_rules(spark, sf0001, sets, rules).count()
    second = baskets.basket_file_rules(spark, sf0001, sets, rules).count()
    assert first == second
    assert spark.read.parquet(sets).count() == baskets.frequent_itemsets(spark, sf0001, 0.01).count()


def test_no_baskets_give_no_itemsets(spark):
    mined = fim.frequent_itemsets(spark.createDataFrame([], "items array<string>"), 0.3, 2)
    assert mined.n_baskets == 0 and mined.itemsets.count() == 0
    assert fim.association_rules(mined, 0.6).count() == 0
    counts = rr.rule_stage_counts(mined.itemsets, 0.6).first()
    assert (counts.candidates, counts.itemsets, counts.scored_rules, counts.kept_rules) == (0, 0, 0, 0)


def test_nothing_stays_cached_after_mining(spark, sf0001):
    from grovecart.plans import baskets as jobs

    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert jobs.customer_item_rules(spark, sf0001).count() >= 0
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before

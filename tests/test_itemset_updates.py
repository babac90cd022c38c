"""Itemsets after each delivery equal a search of all baskets so far."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import duckdb
import pytest

from grovecart.operators.itemset_updates import ItemsetState, deliver
from grovecart.plans import tills
from grovecart.plans.baskets import till_baskets
from grovecart.operators.itemsets import frequent_itemsets


def all_frequent(baskets, need):
    counts = Counter(c for items in baskets.values() for k in range(1, len(items) + 1) for c in combinations(sorted(items), k))
    return {c: n for c, n in counts.items() if n >= need}


def delivery(rng, step):
    """Made-up scans: new baskets, late items of earlier ones, and repeated rows."""
    first = step * 30
    new = [(first + b, f"i{min(int(rng.expovariate(0.35)), 11)}") for b in range(30 if step != 3 else 0) for _ in range(rng.randint(1, 5))]
    late = [(rng.randrange(first), f"i{rng.randint(0, 6)}") for _ in range(25)] if first else []
    return new + late + rng.sample(new + late, 5)


@pytest.mark.parametrize(("support", "least", "seed"), [(0.1, 1, 1), (0.04, 3, 2)])
def test_each_state_equals_a_search_of_all_baskets(spark, scratch, support, least, seed):
    rng, state, baskets = random.Random(seed), None, {}
    before = {}
    for step in range(5):
        rows = delivery(rng, step)
        for basket, item in rows:
            baskets.setdefault(basket, set()).add(item)
        scans = spark.createDataFrame(rows, "basket_id bigint, item string")
        for _ in range(2 if step == 2 else 1):  # a delivery may be run again
            latest = deliver(spark, state, scans, f"{scratch}/{step}", support, least)
        state = ItemsetState.load(spark, f"{scratch}/{step}")
        assert state == latest and state.baskets == len(baskets)
        expected = all_frequent(baskets, max(math.ceil(support * len(baskets)), least))
        sets = state.sets(spark).collect()
        assert {tuple(r["items"]): r.freq for r in sets if r.frequent} == expected
        assert {tuple(r["items"]) for r in sets if r.was_frequent} == set(before)
        before = expected


def test_a_delivery_takes_few_spark_jobs(spark, scratch):
    # Made-up scans: each delivery adds baskets, extends an earlier one and brings new itemsets.
    state, jobs = None, []
    for step in range(3):
        rows = [(step * 40 + b - (b == 0), f"i{(b + k * step) % 9}") for b in range(40) for k in range(4)]
        scans = spark.createDataFrame(rows, "basket_id bigint, item string")
        spark.sparkContext.setJobGroup(f"delivery-{scratch}-{step}", "one delivery")
        state = deliver(spark, state, scans, f"{scratch}/{step}", 0.05, 2)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"delivery-{scratch}-{step}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < max(jobs) <= 20, jobs


def test_a_small_delivery_of_equal_large_baskets_brings_no_flood_of_itemsets(spark, scratch):
    # Made-up scans: 18 items that are bought alone, then three baskets that hold all of them.
    first = [(b, f"i{b % 18}") for b in range(720)]
    second = [(1000 + b, f"i{k}") for b in range(3) for k in range(18)] + [(2000 + b, "i0") for b in range(10)]
    state = None
    for step, rows in enumerate((first, second)):
        state = deliver(spark, state, spark.createDataFrame(rows, "basket_id bigint, item string"), f"{scratch}/{step}", 0.1)
    assert {tuple(r["items"]): r.freq for r in state.sets(spark).collect()} == {(f"i{k}",): 43 + 10 * (k == 0) for k in range(18)}


def test_weekly_changes_lead_to_the_itemsets_of_the_whole_table(spark, sf0001):
    rows = tills.weekly_itemset_changes(spark, sf0001).orderBy("week").collect()
    state = {}
    for r in rows:
        assert r.change == ("left" if state.get(tuple(r["items"])) == "entered" else "entered")
        state[tuple(r["items"])] = r.change
    purchases = spark.read.parquet(f"{sf0001}/purchases.parquet")
    n = purchases.select("basket_id").distinct().count()
    mined = frequent_itemsets(till_baskets(purchases), (max(math.ceil(0.01 * n), 5) - 0.5) / n)
    assert {s for s, change in state.items() if change == "entered"} == {tuple(r["items"]) for r in mined.itemsets.collect()}
    assert all(r.week.weekday() == 0 for r in rows)

    # One week in the middle, counted from the table.
    week = rows[len(rows) // 2].week
    until = date.fromordinal(week.toordinal()) + timedelta(days=7)
    baskets = dict(duckdb.sql(f"SELECT basket_id, list(DISTINCT item_code) FROM '{sf0001}/purchases.parquet' WHERE received_at < '{until}' GROUP BY 1").fetchall())
    for r in rows:
        if r.week == week:
            assert r.baskets == len(baskets)
            assert r.freq == sum(set(r["items"]) <= set(items) for items in baskets.values())

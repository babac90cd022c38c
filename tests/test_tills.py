"""Rules by store, rule reports, backtests and suggestions from till scans."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from grovecart.operators import itemsets as fim
from grovecart.operators.grouped_rules import rules_by_group
from grovecart.operators.rule_use import top_rules_by_lift, triggered_rules
from grovecart.plans import tills
from grovecart.session import table
from tests.conftest import data_root
from tests.oracle import assert_same, canonical


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(tills.REFERENCE_SQL))
def test_job_matches_reference_sql(spark, folder, name):
    tables = os.path.join(data_root(), folder)
    assert_same(getattr(tills, name)(spark, tables), tables, tills.REFERENCE_SQL[name])


def test_rules_of_a_group_are_those_of_its_baskets_alone(spark):
    rnd = random.Random(5)
    sizes = {1: 300, 2: 40, 3: 20, 4: 3}
    rows = [(g, rnd.sample("abcdef", rnd.randint(0, 6))) for g, n in sizes.items() for _ in range(n)]
    rows.append((None, ["a", "b"]))
    baskets = spark.createDataFrame(rows, "group int, items array<string>")
    got = rules_by_group(baskets, 0.1, 0.3, min_baskets=4, num_partitions=3)
    want = []
    for group, n in sizes.items():
        own = baskets.where(F.col("group") == group)
        _, rules = fim.mine_rules(own, max(0.1, min(1.0, 3.5 / n)), 0.3)
        enough = rules.where("freq_union >= 4").withColumn("group", F.lit(group))
        want += enough.select(got.columns).collect()
    assert {r.group for r in want} == {1, 2, 3}
    assert canonical(got.collect()) == canonical(want)


def test_no_baskets_give_no_group_rules(spark):
    assert rules_by_group(spark.createDataFrame([], "group int, items array<string>"), 0.1, 0.3).count() == 0


def test_largest_store_has_the_rules_of_its_own_scans(spark, sf001):
    got = tills.basket_rules_by_store(spark, sf001)
    assert dict(got.dtypes)["store_id"] == "int"
    own = table(spark, sf001, "purchases").where("store_id = 7")
    _, rules = fim.mine_rules(fim.baskets_from_rows(own, ["basket_id"], "item_code"), 0.02, 0.3)
    assert rules.count() > 0
    assert canonical(got.where("store_id = 7").drop("store_id").collect()) == canonical(
        rules.where("freq_union >= 5").collect()
    )


def test_a_rule_is_triggered_once_by_its_whole_antecedent(spark):
    holders = spark.createDataFrame([(1, ["a", "b", "c"]), (2, ["a"]), (3, [])], "who int, items array<string>")
    rules = spark.createDataFrame([(["a", "b"], ["d"]), (["a"], ["b"])], "antecedent array<string>, consequent array<string>")
    counts = spark.createDataFrame([("a", 2), ("b", 1)], "item string, freq_item long")
    got = triggered_rules(holders, rules, counts).collect()
    assert sorted((r.who, r.consequent[0]) for r in got) == [(1, "b"), (1, "d"), (2, "b")]


def test_close_lifts_are_ranked_by_their_exact_ratio(spark):
    # Both ratios are the same double; the second is larger.
    low, high = (10**9 - 2, 10**9 - 1), (10**9 - 1, 10**9)
    assert low[0] * high[1] < high[0] * low[1]
    rows = [([name], ["y"], union, union / whole) for name, (union, whole) in {"a": low, "b": high}.items()]
    rules = spark.createDataFrame(rows, "antecedent array<string>, consequent array<string>, freq_union long, confidence double")
    ranked = {r.antecedent[0]: r["rank"] for r in top_rules_by_lift(rules, 2).collect()}
    assert ranked == {"b": 1, "a": 2}

"""Decision trees on small tables with known trees, and the tree description jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from grovecart.operators import trees as tr
from grovecart.operators.table_tree import TableTree, fit_table_tree, leaf_rules, profile_rows
from grovecart.session import new_output_dir
from grovecart.sources import text as src
from tests.lines import line_table

# Made-up rows for the test, chosen so the fitted tree is known.
KNOWN = """age,job,income
20,clerk,low
25,clerk,low
30,clerk,low
50,clerk,low
55,sales,low
22,sales,low
24,exec,low
45,exec,high
50,exec,high
60,exec,high
60,exec,high
60,exec,low"""


def _valid(spark, text):
    lines = line_table(spark, text)
    header = src.read_header(lines)
    rows, _ = src.read_delimited(lines, header)
    return src.valid_rows(src.drop_header_rows(rows, header), header), header


def _fit(spark, text, max_depth=5, max_bins=None):
    valid, header = _valid(spark, text)
    _, profile = profile_rows(valid, header)
    model = fit_table_tree(valid, profile, max_depth=max_depth, max_bins=max_bins or 32)
    model.save(spark, new_output_dir(spark, "test-tree"))
    return valid, model


def test_known_tree(spark):
    valid, model = _fit(spark, KNOWN)
    assert model.profile.tokens(1) == ["clerk", "exec", "sales"]
    assert model.profile.labels == ["high", "low"]
    assert (model.tree.depth, model.tree.numNodes) == (2, 5)
    nodes = tr.read_nodes(spark, model.tree_path)
    rules = {leaf: (rule, pred) for leaf, rule, pred in leaf_rules(model, nodes)}
    assert rules == {
        0: ("job in {exec} and age <= 24.5", "low"),
        1: ("job in {exec} and age > 24.5", "high"),
        2: ("job not in {exec}", "low"),
    }
    leaves = {n.leaf: (round(n.probability, 9)) for n in nodes if n.is_leaf}
    assert leaves == {0: 1.0, 1: 0.8, 2: 1.0}
    scored = model.score(valid)
    assert tr.holdout_error(scored).first().wrong_rows == 1
    counts = {r.leaf: r.rows for r in tr.leaf_counts(scored).collect()}
    assert counts == {0: 1, 1: 5, 2: 6}


def test_derived_bins_move_the_threshold(spark):
    valid, header = _valid(spark, KNOWN)
    _, profile = profile_rows(valid, header)
    assert profile.max_bins == 3
    model = fit_table_tree(valid, profile).save(spark, new_output_dir(spark, "test-tree"))
    nodes = tr.read_nodes(spark, model.tree_path)
    assert [n.threshold for n in nodes if n.threshold is not None] == [27.5]
    with pytest.raises(ValueError):
        fit_table_tree(valid, profile, max_bins=2)


def _skewed(spark, yes: str, no: str) -> str:
    lines = ["c,y"]
    for cat, zeros, ones in [("A", 70, 30), ("B", 0, 10), ("C", 5, 45)]:
        lines += [f"{cat},{no}"] * zeros + [f"{cat},{yes}"] * ones
    return "\n".join(lines)


@pytest.mark.parametrize("yes,no,left,wrong", [("1", "0", ["A", "B"], 45), ("p", "q", ["B", "C"], 35)])
def test_skewed_categories_follow_class_codes(spark, yes, no, left, wrong):
    valid, model = _fit(spark, _skewed(spark, yes, no), max_depth=1)
    nodes = tr.read_nodes(spark, model.tree_path)
    root = nodes[0]
    assert [model.profile.tokens(0)[c] for c in root.categories] == left
    assert tr.holdout_error(model.score(valid)).first().wrong_rows == wrong


def test_reloaded_model_scores_the_same(spark):
    valid, model = _fit(spark, KNOWN)
    again = TableTree.load(spark.newSession(), model.path)
    a = {r.line_id: (r.prediction, r.probability) for r in model.score(valid).collect()}
    b = {r.line_id: (r.prediction, r.probability) for r in again.score(valid).collect()}
    assert a == b


def test_routing_by_node_table_equals_scoring(spark):
    from pyspark.ml.functions import vector_to_array

    valid, model = _fit(spark, KNOWN)
    nodes = tr.read_nodes(spark, model.tree_path)
    leaf_pred = {n.path: float(n.prediction) for n in nodes if n.is_leaf}
    scored = model.score(valid).withColumn("_x", vector_to_array("features"))
    routed = scored.withColumn("path", tr.route_expression(nodes, lambda i: F.get(F.col("_x"), i)))
    for r in routed.collect():
        assert leaf_pred[r.path] == r.prediction


def test_errors_with_baseline_on_empty_rows(spark):
    df = spark.createDataFrame([], "label double, prediction double")
    row = tr.errors_with_baseline(df, 0.0).first()
    assert row.test_rows == 0 and row.test_error is None and row.baseline_error is None

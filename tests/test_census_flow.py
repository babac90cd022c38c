"""Laws of the census tree jobs and the planted-label trees on the sf0.01 tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from grovecart.operators import trees as tr
from grovecart.plans import census


def test_tree_nodes_laws(spark, sf001):
    nodes = {r.path: r for r in census.tree_nodes(spark, sf001).collect()}
    run = census.census_fit(spark, sf001)
    assert nodes[""].rows == run.train.count()
    for path, n in nodes.items():
        if not n.is_leaf:
            assert n.rows == nodes[path + "L"].rows + nodes[path + "R"].rows
            assert n.feature is not None
    assert len(nodes) == run.model.tree.numNodes
    assert max(n.depth for n in nodes.values()) == run.model.tree.depth <= 5


def test_tree_rules_cover_training_rows_once(spark, sf001):
    rules = census.tree_rules(spark, sf001).collect()
    run = census.census_fit(spark, sf001)
    assert sum(r.rows_covered for r in rules) == run.train.count()
    assert all(r.rows_correct <= r.rows_covered for r in rules)
    assert [r.leaf for r in sorted(rules, key=lambda r: r.leaf)] == list(range(len(rules)))


def test_routing_agrees_with_scoring(spark, sf001):
    assert census.tree_node_routing(spark, sf001).count() == 0


def test_holdout_error_beats_majority(spark, sf001):
    err = census.holdout_error(spark, sf001).first()
    base = census.majority_baseline_error(spark, sf001).first()
    assert err.test_rows == base.test_rows > 0
    assert err.error <= base.error
    assert census.misclassified_rows(spark, sf001).count() == err.wrong_rows


def test_confusion_counts_laws(spark, sf001):
    conf = census.confusion_counts(spark, sf001).collect()
    err = census.holdout_error(spark, sf001).first()
    assert sum(r.rows for r in conf) == err.test_rows
    assert sum(r.rows for r in conf if r.actual == r.predicted) == err.test_rows - err.wrong_rows


def test_report_probabilities_parse_back(spark, sf001):
    report = census.prediction_report(spark, sf001).withColumnRenamed("probability", "text")
    scored = census.predict_with_probability(spark, sf001)
    joined = report.join(scored, "line_id").collect()
    labels = census.census_fit(spark, sf001).model.profile.labels
    for r in joined:
        assert abs(float(r.text) - r.probability) <= 5e-7
        assert r.predicted == labels[int(r.prediction)]
        assert len(r.text.split(".")[1]) == 6


def test_written_report_round_trips(spark, sf001, scratch):
    path = os.path.join(scratch, "report")
    back = census.write_predictions(spark, sf001, path)
    report = census.prediction_report(spark, sf001).select("actual", "predicted", "probability")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, report.collect()))


def test_saved_model_scores_like_the_fitted_one(spark, sf001):
    reloaded = {r.line_id: (r.prediction, r.probability) for r in census.score_with_saved_model(spark, sf001).collect()}
    fitted = {r.line_id: (r.prediction, r.probability) for r in census.predict_with_probability(spark, sf001).collect()}
    assert reloaded == fitted


def test_applicants_skip_unseen_categories(spark, sf001):
    scored = census.score_applicants_saved_model(spark, sf001)
    unseen = census.unseen_category_tokens(spark, sf001)
    assert scored.count() > 0
    ids = [r.line_id for r in scored.collect()]
    assert len(ids) == len(set(ids))
    first_bad = {r.first_line_id for r in unseen.collect()}
    assert not first_bad & set(ids)


def test_node_rows_equal_the_counts_stored_with_the_tree(spark, sf001):
    run = census.census_fit(spark, sf001)
    nodes = tr.read_nodes(spark, run.model.tree_path)
    stored = {r.id: r.rawCount for r in spark.read.parquet(run.model.tree_path + "/data").collect()}
    routed = {r.path: r.rows for r in census.tree_nodes(spark, sf001).collect()}
    assert {n.path: stored[n.node_id] for n in nodes} == routed

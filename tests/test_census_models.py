"""Trees on small tables with a known answer, and the laws of tuning and pruning on the census table."""

from __future__ import annotations

import math
import os
import statistics

import pytest

from grovecart.functions.split import is_train_row
from grovecart.operators.number_tree import NumberTree
from grovecart.operators import tree_choice
from grovecart.operators.table_tree import TableTree
from grovecart.operators.trees import tree_classifier
from grovecart.plans import census, census_models
from grovecart.sources import text as src
from tests.lines import line_table

JOBS = ["clerk", "cook", "guard"]


def save_lines(spark, folder, lines):
    line_table(spark, "\n".join(lines)).write.mode("overwrite").parquet(f"{folder}/census_text.parquet")


def trained(spark, count):
    """Which of the first ``count`` data lines are training rows; line ids start at 2 below the header."""
    ids = spark.range(2, count + 2)
    return [r.t for r in ids.orderBy("id").select(is_train_row(ids["id"]).alias("t")).collect()]


def test_a_class_tree_finds_the_rule_behind_the_table(spark, scratch):
    def pay(age, job):
        return "high" if job == "cook" or age > 40 else "low"

    data = [(20 + k * 7 % 50, JOBS[k % 3]) for k in range(300)]
    save_lines(spark, scratch, ["age,job,pay", *(f"{a},{j},{pay(a, j)}" for a, j in data)])
    row = census.train_table_tree(spark, scratch).first()
    assert row.asDict() == {
        "train_rows": sum(trained(spark, 300)), "num_classes": 2, "max_bins": 3, "categorical_features": 1,
        "tree_depth": row.tree_depth, "num_nodes": row.num_nodes,
    }
    # With three bins the age can't be split exactly, so leaves may stay mixed, but jobs are told apart.
    assert row.num_nodes >= 3
    assert census.holdout_error(spark, scratch).first().error < census.majority_baseline_error(spark, scratch).first().error


def test_a_class_tree_on_categories_alone_is_exact(spark, scratch):
    data = [(JOBS[k % 3], "ab"[k // 3 % 2]) for k in range(240)]
    save_lines(spark, scratch, ["job,shift,pay", *(f"{j},{s},{'high' if j == 'cook' and s == 'b' else 'low'}" for j, s in data)])
    row = census.train_table_tree(spark, scratch).first()
    assert (row.num_classes, row.max_bins, row.categorical_features, row.tree_depth, row.num_nodes) == (2, 3, 2, 2, 5)
    assert census.holdout_error(spark, scratch).first().error == 0
    assert {r.rule for r in census.tree_rules(spark, scratch).collect() if r.predicted == "high"} in (
        {"job not in {clerk,guard} and shift not in {a}"}, {"shift not in {a} and job not in {clerk,guard}"},
        {"job not in {clerk,guard} and shift in {b}"}, {"job in {cook} and shift not in {a}"},
        {"job in {cook} and shift in {b}"}, {"shift in {b} and job in {cook}"}, {"shift in {b} and job not in {clerk,guard}"},
        {"shift not in {a} and job in {cook}"},
    )


def test_a_number_tree_predicts_the_mean_of_each_group(spark, scratch):
    groups = [(j, g) for j in JOBS for g in (1, 2, 10)]
    rows = [(groups[k % 9], 100 * (k % 9) + k % 2) for k in range(360)]
    save_lines(spark, scratch, ["hours,job,grade", *(f"{hours},{job},{grade}" for (job, grade), hours in rows)])
    path = os.path.join(scratch, "model")
    row = census_models.census_numeric_target_tree(spark, scratch, "hours", ("grade",), 5, path).first()
    train = [h for (_, h), t in zip(rows, trained(spark, 360)) if t]
    means = {k: statistics.fmean(h for h in train if h // 100 == k) for k in range(9)}
    assert (row.train_rows, row.test_rows, row.categorical_features) == (len(train), 360 - len(train), 2)
    assert row.train_rmse == pytest.approx(math.sqrt(statistics.fmean((h - means[h // 100]) ** 2 for h in train)))
    assert row.train_baseline_rmse == pytest.approx(statistics.pstdev(train))
    assert row.test_rmse < 1 < row.test_baseline_rmse
    model = NumberTree.load(spark, path)
    new = spark.createDataFrame([("cook", "10"), ("clerk", "1")], "job string, grade string")
    assert sorted(r.prediction for r in model.score(new).collect()) == pytest.approx(sorted([means[5], means[0]]))
    with pytest.raises(Exception, match="already exists"):
        census_models.census_numeric_target_tree(spark, scratch, "hours", ("grade",), 5, path, "error")


@pytest.mark.parametrize(
    ("cells", "message"), [(["NaN,1", "2,3"], "hours"), (["1,Infinity", "2,3"], "grade"), (["1,a", "2,b", "3,4"], "grade")]
)
def test_a_number_tree_names_the_column_it_cannot_use(spark, scratch, cells, message):
    save_lines(spark, scratch, ["hours,grade", *cells * 20])
    with pytest.raises(ValueError, match=message):
        census_models.census_numeric_target_tree(spark, scratch, "hours", ())


def test_words_in_the_target_count_as_their_code(spark, scratch):
    save_lines(spark, scratch, ["hours,grade", *["none,a", "part,b", "7,c"] * 30])
    row = census_models.census_numeric_target_tree(spark, scratch, "hours", ()).first()
    assert (row.train_rmse, row.test_rmse, row.tree_depth) == (0, 0, 2)


def test_tuning_chooses_by_training_rows_alone(spark, sf0001, scratch):
    path = os.path.join(scratch, "model")
    found = census_models.census_tree_tuning(spark, sf0001, path=path).collect()
    data = census.census_data(spark, sf0001)
    training = data.valid.where(is_train_row(data.valid["line_id"])).select("line_id", "income").collect()
    assert {(r.impurity, r.max_depth) for r in found} == {(i, d) for i in ("gini", "entropy") for d in (3, 5, 8)}
    assert {r.validation_rows for r in found} == {len(training)}
    chosen = [r for r in found if r.chosen]
    assert len(chosen) == 1 and chosen[0].test_error is not None
    assert chosen[0] == min(found, key=lambda r: (r.wrong_rows, r.max_depth, r.impurity != "gini"))
    assert all(r.test_error is None for r in found if not r.chosen)
    assert TableTree.load(spark, path).tree.depth <= chosen[0].max_depth

    # The same table with the classes of all test rows exchanged leads to the same choice.
    ids = {r.line_id for r in training}
    lines = spark.read.parquet(f"{sf0001}/census_text.parquet").orderBy("line_id").collect()
    swap = {"<=50K": ">50K", ">50K": "<=50K"}

    def changed(r):
        head, _, label = r.line.rpartition(",")
        bare = label.strip()
        return r.line if r.line_id in ids or bare not in swap else f"{head},{label.replace(bare, swap[bare])}"

    spark.createDataFrame([(r.line_id, r.source_file, r.line_no, changed(r)) for r in lines], "line_id bigint, source_file string, line_no int, line string").write.parquet(f"{scratch}/census_text.parquet")
    again = census_models.census_tree_tuning(spark, scratch).collect()
    assert [r[:6] for r in again] == [r[:6] for r in found]
    assert [r.test_error for r in again] != [r.test_error for r in found]


def test_one_tree_for_each_fold_measures_all_depths(spark, sf0001, monkeypatch):
    data = census.census_data(spark, sf0001)
    points, bins = census_models.class_points(data).where("is_train"), data.profile.max_bins
    fitted = []

    def counted(*settings):
        fitted.append(settings)
        return tree_classifier(*settings)

    monkeypatch.setattr(tree_choice, "tree_classifier", counted)
    found = tree_choice.cross_validate(points, 3, ("gini", "entropy"), (2, 4, 7), bins)
    assert len(fitted) == 6
    for s in found:
        single = [
            tree_choice.wrong_rows(tree_classifier(s.max_depth, bins, s.impurity).fit(points.where(f"fold <> {fold}")), points.where(f"fold = {fold}"))
            for fold in range(3)
        ]
        assert (s.rows, s.wrong) == tuple(map(sum, zip(*single)))


def test_pruning_never_makes_held_out_rows_worse(spark, sf001, scratch):
    path = os.path.join(scratch, "model")
    full, small = census_models.census_tree_pruning(spark, sf001, path=path).collect()
    assert (full.stage, small.stage) == ("full", "pruned")
    assert small.nodes < full.nodes and small.depth <= full.depth and small.pruning_wrong < full.pruning_wrong
    assert (small.pruning_rows, small.test_rows) == (full.pruning_rows, full.test_rows)
    data = census.census_data(spark, sf001)
    loaded = TableTree.load(spark, path)
    tests = loaded.score(data.valid.where(~is_train_row(data.valid["line_id"])))
    assert tests.where("prediction <> label").count() == small.test_wrong
    # Every branch left pays: a node whose leaves all agree on a class would have been cut.
    saved = {r.id: r for r in spark.read.parquet(f"{path}/tree/data").collect()}
    assert len(saved) == small.nodes
    for node in saved.values():
        if node.leftChild >= 0:
            left, right = saved[node.leftChild], saved[node.rightChild]
            assert left.leftChild >= 0 or right.leftChild >= 0 or left.prediction != right.prediction


def test_pruning_removes_a_branch_that_only_fits_noise(spark, scratch):
    from pyspark.ml.functions import array_to_vector
    from pyspark.sql import functions as F

    from grovecart.operators.tree_choice import pruned
    from grovecart.operators.trees import tree_classifier

    def points(rows):
        frame = spark.createDataFrame(rows, "label double, x double, y double")
        return frame.select("label", array_to_vector(F.array("x", "y")).alias("features"))

    # The class follows x; where x is 1, some growing rows with y = 1 are labelled wrongly.
    growing = [(0.0, 0.0, 0.0)] * 20 + [(1.0, 1.0, 0.0)] * 20 + [(0.0, 1.0, 1.0)] * 5
    held_out = [(0.0, 0.0, 0.0)] * 4 + [(1.0, 1.0, 0.0)] * 4 + [(1.0, 1.0, 1.0)] * 4
    tree_classifier(4).fit(points(growing)).write().save(f"{scratch}/full")
    small = pruned(spark, f"{scratch}/full", points(held_out), f"{scratch}/cut")
    assert (small.numNodes, small.depth) == (3, 1)
    assert small.transform(points(held_out)).where("prediction <> label").count() == 0
    none = pruned(spark, f"{scratch}/full", points(held_out).where("false"), f"{scratch}/none")
    assert none.numNodes == 1


def test_valid_rows_keep_their_cells(spark, scratch):
    save_lines(spark, scratch, ["a,b", ' "x, y",1'])
    assert src.valid_rows(census.read_delimited(spark, scratch), src.Header(("a", "b"))).first().a == " x, y"

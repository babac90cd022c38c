"""Decision-tree training, scoring, evaluation and description.

Training is Spark ML's ``DecisionTreeClassifier`` (greedy binary splits on Gini
gain, binned thresholds, unordered category sets). A row goes *left* when its
value is ``<= threshold`` or its category code is in the split's set.

A fitted tree is described by a small node table read from the model's saved
form (one row per node, at most ``2^(depth+1) - 1`` rows). Row counts per node
and per leaf come from one aggregation over the rows' leaf index, so describing
the tree is a distributed job whose cost grows with the rows, not the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def tree_classifier(
    max_depth: int = 5, max_bins: int = 32, impurity: str = "gini", seed: int = 42
) -> DecisionTreeClassifier:
    """The classifier every job uses: Gini by default, fixed seed, leaf index output."""
    return DecisionTreeClassifier(
        labelCol="label",
        featuresCol="features",
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity=impurity,
        seed=seed,
        leafCol="leaf",
    )


def train_tree(
    points: DataFrame, max_depth: int = 5, max_bins: int = 32, impurity: str = "gini", seed: int = 42
) -> DecisionTreeClassificationModel:
    """Fit a classifier on ``label, features`` points (continuous features)."""
    return tree_classifier(max_depth, max_bins, impurity, seed).fit(points)


def predicted_probability(prediction: str = "prediction", probability: str = "probability") -> Column:
    """The leaf's share of the predicted class."""
    return F.get(vector_to_array(F.col(probability)), F.col(prediction).cast("int"))


def scored(model, rows: DataFrame) -> DataFrame:
    """Rows with ``prediction``, ``probability`` (of the prediction) and ``leaf``."""
    out = model.transform(rows)
    return out.withColumn("probability", predicted_probability()).drop("rawPrediction")


def holdout_error(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``test_rows, wrong_rows, error`` in a single pass; error is null on no rows."""
    wrong = F.count_if(F.col(label) != F.col(prediction)).cast("bigint")
    total = F.count("*").cast("bigint")
    return pred.agg(
        total.alias("test_rows"),
        wrong.alias("wrong_rows"),
        F.try_divide(wrong.cast("double"), total.cast("double")).alias("error"),
    )


def errors_with_baseline(scored_rows: DataFrame, majority, label: str = "label") -> DataFrame:
    """One pass: ``test_rows, wrong_rows, test_error, baseline_error``.

    ``baseline_error`` is the error of always predicting ``majority``.
    """
    total = F.count("*").cast("bigint")
    wrong = F.count_if(F.col(label) != F.col("prediction")).cast("bigint")
    base = F.count_if(~F.col(label).eqNullSafe(F.lit(majority))).cast("bigint")
    return scored_rows.agg(
        total.alias("test_rows"),
        wrong.alias("wrong_rows"),
        F.try_divide(wrong.cast("double"), total.cast("double")).alias("test_error"),
        F.try_divide(base.cast("double"), total.cast("double")).alias("baseline_error"),
    )


def split_evaluation(scored_rows: DataFrame, label: str = "label", is_train: str = "is_train") -> DataFrame:
    """One row from one job: ``train_rows, test_rows, wrong_rows, test_error, baseline_error, majority``.

    ``scored_rows`` holds training and test rows with the model's ``prediction``.
    Rows are counted per class (training rows, test rows, wrong test rows); the
    majority class is the class with the most training rows, ties going to the
    lowest label, and ``baseline_error`` is its error on the test rows. Errors
    are null when there are no test rows.
    """
    train, lab = F.col(is_train), F.col(label)
    per_class = scored_rows.groupBy(lab.alias("_label")).agg(
        F.count_if(train).alias("n_train"),
        F.count_if(~train).alias("n_test"),
        F.count_if(~train & (lab != F.col("prediction"))).alias("n_wrong"),
    )
    rank = F.struct(F.col("n_train"), -F.col("_label"))
    summary = per_class.agg(
        F.sum("n_train").cast("bigint").alias("train_rows"),
        F.sum("n_test").cast("bigint").alias("test_rows"),
        F.sum("n_wrong").cast("bigint").alias("wrong_rows"),
        F.max_by("_label", rank).alias("majority"),
        F.max_by("n_test", rank).alias("_majority_test"),
    )
    tests = F.col("test_rows").cast("double")
    return summary.select(
        F.coalesce(F.col("train_rows"), F.lit(0)).cast("bigint").alias("train_rows"),
        F.coalesce(F.col("test_rows"), F.lit(0)).cast("bigint").alias("test_rows"),
        F.coalesce(F.col("wrong_rows"), F.lit(0)).cast("bigint").alias("wrong_rows"),
        F.try_divide(F.col("wrong_rows").cast("double"), tests).alias("test_error"),
        F.try_divide((F.col("test_rows") - F.col("_majority_test")).cast("double"), tests).alias("baseline_error"),
        "majority",
    )


# ---------------------------------------------------------------- node table


@dataclass(frozen=True)
class Node:
    """One node of a fitted tree, named by its path from the root ('' then L/R)."""

    path: str
    node_id: int
    is_leaf: bool
    feature: int | None
    threshold: float | None
    categories: tuple[int, ...] | None
    prediction: int
    probability: float
    leaf: int | None


def read_nodes(spark: SparkSession, tree_path: str) -> list[Node]:
    """Read the saved node data of a tree (model-sized) and name nodes by path.

    ``tree_path`` is the folder the tree model was saved to. Leaves are numbered left to right, as ``leafCol`` does.
    """
    data = spark.read.parquet(f"{tree_path.rstrip('/')}/data").collect()
    by_id = {r.id: r for r in data}
    nodes: list[Node] = []
    leaf_counter = [0]

    def walk(node_id: int, path: str) -> None:
        r = by_id[node_id]
        stats = list(r.impurityStats)
        total = sum(stats)
        pred = int(r.prediction)
        prob = stats[pred] / total if total > 0 else 0.0
        if r.leftChild < 0:
            nodes.append(Node(path, node_id, True, None, None, None, pred, prob, leaf_counter[0]))
            leaf_counter[0] += 1
            return
        sp = r.split
        if sp.numCategories < 0:
            threshold = float(sp.leftCategoriesOrThreshold[0])
            nodes.append(Node(path, node_id, False, sp.featureIndex, threshold, None, pred, prob, None))
        else:
            cats = tuple(sorted(int(c) for c in sp.leftCategoriesOrThreshold))
            nodes.append(Node(path, node_id, False, sp.featureIndex, None, cats, pred, prob, None))
        walk(r.leftChild, path + "L")
        walk(r.rightChild, path + "R")

    walk(0, "")
    return nodes


def leaf_counts(scored_rows: DataFrame, label: str = "label") -> DataFrame:
    """``leaf, rows, rows_correct`` from rows scored with the leaf index."""
    return scored_rows.groupBy(F.col("leaf").cast("int").alias("leaf")).agg(
        F.count("*").cast("bigint").alias("rows"),
        F.count_if(F.col(label) == F.col("prediction")).cast("bigint").alias("rows_correct"),
    )


def node_rows(spark: SparkSession, nodes: list[Node], counts: DataFrame) -> DataFrame:
    """``path, rows``: rows reaching each node, summed from the leaves below it."""
    pairs = [
        (n.path, leaf.leaf)
        for n in nodes
        for leaf in nodes
        if leaf.is_leaf and leaf.path.startswith(n.path)
    ]
    under = spark.createDataFrame(pairs, "path string, leaf int")
    return (
        F.broadcast(under)
        .join(counts, "leaf", "left")
        .groupBy("path")
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"))
    )


def route_expression(nodes: list[Node], value_of) -> Column:
    """A nested CASE that routes a row from the root to its leaf's path.

    ``value_of(feature_index)`` gives the row's value of a feature as a column.
    """
    by_path = {n.path: n for n in nodes}

    def build(path: str) -> Column:
        n = by_path[path]
        if n.is_leaf:
            return F.lit(path)
        v = value_of(n.feature)
        if n.categories is None:
            cond = v <= F.lit(n.threshold)
        else:
            cond = v.isin([float(c) for c in n.categories])
        return F.when(cond, build(path + "L")).otherwise(build(path + "R"))

    return build("")

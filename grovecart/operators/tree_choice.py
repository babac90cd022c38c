"""Choosing how large a class tree should be: cross-validation of its settings, and pruning.

Both work on encoded points (``label``, ``features``) and see training rows only.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import product

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecart.operators.trees import tree_classifier
from grovecart.session import new_output_dir


@dataclass(frozen=True)
class Setting:
    """Settings of a tree and how many validation rows it predicted wrongly."""

    impurity: str
    max_depth: int
    rows: int
    wrong: int


def wrong_rows(model, points: DataFrame) -> tuple[int, int]:
    """The number of points, and of those whose predicted class is wrong."""
    found = model.transform(points).agg(F.count("*").alias("n"), F.count_if(F.col("prediction") != F.col("label")).alias("wrong"))
    return tuple(found.first())


def wrong_by_depth(model: DecisionTreeClassificationModel, points: DataFrame, depths: tuple[int, ...]) -> dict[int, tuple[int, int]]:
    """For each depth, the number of points and of those predicted wrongly by ``model`` cut off at that depth.

    A split doesn't depend on how deep the tree may grow. So a tree cut off at a depth predicts the same as
    one fitted with that depth, and one pass over the points measures all of them. Only counts for each
    leaf and class reach the driver.
    """
    path = f"{new_output_dir(points.sparkSession, 'fold-tree')}/tree"
    model.write().save(path)
    nodes = {row.id: row for row in points.sparkSession.read.parquet(f"{path}/data").select("id", "prediction", "leftChild", "rightChild").collect()}
    leaves: list[list[float]] = []  # the predictions on the way to each leaf

    def walk(node: int, way: list[float]) -> None:
        way = [*way, nodes[node].prediction]
        if nodes[node].leftChild < 0:
            leaves.append(way)
        else:
            walk(nodes[node].leftChild, way)
            walk(nodes[node].rightChild, way)

    walk(0, [])
    reached = model.transform(points).groupBy(F.col("leaf").cast("int").alias("leaf"), "label").agg(F.count("*").alias("n")).collect()
    return {
        depth: (sum(r.n for r in reached), sum(r.n for r in reached if leaves[r.leaf][: depth + 1][-1] != r.label))
        for depth in depths
    }


def cross_validate(
    points: DataFrame,
    folds: int,
    impurities: tuple[str, ...],
    depths: tuple[int, ...],
    max_bins: int,
    concurrent_fits: int = 4,
    seed: int = 42,
) -> list[Setting]:
    """Validate each pair of settings: each ``fold`` of the points is predicted by a tree fitted on the others.

    Returns the settings, the best one first: that with the fewest wrong rows, of equal ones the
    smallest tree, then the impurity named first. One tree for each impurity and fold, grown to the
    largest depth, holds those of all depths. Trees are fitted ``concurrent_fits`` at a time, since
    a single fit leaves most of a cluster idle between its passes. A fold without points costs nothing,
    and a fold that holds all of them can't be validated.
    """
    def validate(task: tuple[str, int]) -> dict[int, tuple[int, int]]:
        impurity, fold = task
        own = points.where(F.col("fold") == fold)
        if own.isEmpty():
            return dict.fromkeys(depths, (0, 0))
        model = tree_classifier(max(depths), max_bins, impurity, seed).fit(points.where(F.col("fold") != fold))
        return wrong_by_depth(model, own, depths)

    tasks = list(product(impurities, range(folds)))
    with ThreadPoolExecutor(max_workers=concurrent_fits) as pool:
        outcomes = dict(zip(tasks, pool.map(validate, tasks)))
    found = []
    for impurity, depth in product(impurities, depths):
        rows, wrong = map(sum, zip(*(outcomes[impurity, fold][depth] for fold in range(folds))))
        found.append(Setting(impurity, depth, rows, wrong))
    return sorted(found, key=lambda s: (s.wrong, s.max_depth, impurities.index(s.impurity)))


def pruned(
    spark: SparkSession, tree_path: str, held_out: DataFrame, pruned_path: str
) -> DecisionTreeClassificationModel:
    """Cut back the tree saved at ``tree_path`` where its branches don't help on ``held_out`` points.

    From the leaves up, a node becomes a leaf if that predicts no more of the held-out points wrongly
    than the branches below it, as cut so far. It then predicts the most frequent class of the points
    that the tree was grown on, of equal ones the first. The smaller tree is saved to ``pruned_path``
    in Spark's own format and loaded from there.

    Only the counts of held-out points for each leaf and class reach the driver, so their number is
    bounded by the tree's size.
    """
    model = DecisionTreeClassificationModel.load(tree_path)
    model.setLeafCol("leaf")
    counts = model.transform(held_out).groupBy(F.col("leaf").cast("int").alias("leaf"), F.col("label").cast("int").alias("label")).count()
    reached: dict[int, dict[int, int]] = {}
    for row in counts.collect():
        reached.setdefault(row.leaf, {})[row.label] = row["count"]
    saved = spark.read.parquet(f"{tree_path}/data")
    nodes = {row.id: row.asDict(recursive=True) for row in saved.collect()}
    leaves = iter(range(len(nodes)))

    def cut(node: int) -> tuple[int, dict[int, int]]:
        """The wrong held-out points below a node after cutting, and all of them by class."""
        own = nodes[node]
        if own["leftChild"] < 0:
            labels = reached.get(next(leaves), {})
            return sum(labels.values()) - labels.get(int(own["prediction"]), 0), labels
        wrong_left, left = cut(own["leftChild"])
        wrong_right, right = cut(own["rightChild"])
        labels = {label: left.get(label, 0) + right.get(label, 0) for label in left | right}
        as_leaf = sum(labels.values()) - labels.get(int(own["prediction"]), 0)
        if as_leaf <= wrong_left + wrong_right:
            own |= {"leftChild": -1, "rightChild": -1, "gain": -1.0}
            own["split"] |= {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1}
            return as_leaf, labels
        return wrong_left + wrong_right, labels

    kept: list[dict] = []

    def keep(node: int) -> int:
        """Number the remaining nodes anew, each before its branches."""
        own, number = nodes[node], len(kept)
        kept.append(own)
        own["id"] = number
        if own["leftChild"] >= 0:
            own["leftChild"], own["rightChild"] = keep(own["leftChild"]), keep(own["rightChild"])
        return number

    cut(0)
    keep(0)
    spark.createDataFrame(kept, saved.schema).coalesce(1).write.mode("overwrite").parquet(f"{pruned_path}/data")
    spark.read.text(f"{tree_path}/metadata").coalesce(1).write.mode("overwrite").text(f"{pruned_path}/metadata")
    return DecisionTreeClassificationModel.load(pruned_path)

"""More trees on the census rows: a numeric target, settings chosen by cross-validation, and pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecart.functions.split import hash_fold, is_train_row
from grovecart.operators import encoding as enc
from grovecart.operators.importance import column_importance
from grovecart.operators.number_tree import fit_number_tree, number_profile, squared_errors, target_last, with_target
from grovecart.operators.table_tree import TableTree, encoded, feature_numbers, feature_vectors
from grovecart.operators.tree_choice import cross_validate, pruned, wrong_rows
from grovecart.operators.trees import tree_classifier
from grovecart.plans.census import CensusData, census_data, census_fit
from grovecart.session import new_output_dir, reliable

FOLDS = 3


def census_numeric_target_tree(
    spark: SparkSession,
    tables_dir: str,
    target: str = "hoursperweek",
    categorical: tuple[str, ...] = ("educationnum",),
    max_depth: int = 5,
    path: str | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Predict a numeric census column from all others, and compare the errors with those of its mean.

    The tree and its encoder are saved to ``path``. With ``mode`` ``error`` a model there is not replaced.
    """
    data = census_data(spark, tables_dir)
    profile = number_profile(data.valid, target_last(data.header, target), categorical)
    rows = feature_vectors(feature_numbers(with_target(data.valid, profile), profile), profile)
    points = reliable(rows.select("label", "features", is_train_row(F.col("line_id")).alias("is_train")), "number-points")
    train = points.where("is_train")
    model = fit_number_tree(train, profile, max_depth)
    model.save(spark, path or f"{new_output_dir(spark, 'number-tree')}/model", mode)
    mean = train.agg(F.avg("label")).first()[0]
    errors = squared_errors(model.predict(points), mean)
    return errors.select(
        "train_rows",
        "test_rows",
        F.lit(len(profile.categorical_idx)).alias("categorical_features"),
        "train_rmse",
        "test_rmse",
        "train_baseline_rmse",
        "test_baseline_rmse",
        F.lit(model.tree.depth).alias("tree_depth"),
    )


def class_points(data: CensusData) -> DataFrame:
    """Encoded census rows with ``is_train`` and, for training rows, a ``fold``."""
    enc.require_no_mixed(enc.mixed_from_summary(data.summary, data.header))
    enc.require_no_nonfinite(enc.nonfinite_from_summary(data.summary, data.profile.continuous_idx))
    split = data.valid.withColumns({"_train": is_train_row(F.col("line_id")), "_fold": hash_fold(F.col("line_id"), FOLDS)})
    points = encoded(split, data.profile)
    return reliable(points.select("label", "features", F.col("_train").alias("is_train"), F.col("_fold").alias("fold")), "class-points")


def census_tree_tuning(
    spark: SparkSession,
    tables_dir: str,
    impurities: tuple[str, ...] = ("gini", "entropy"),
    depths: tuple[int, ...] = (3, 5, 8),
    path: str | None = None,
    concurrent_fits: int = 4,
) -> DataFrame:
    """Choose impurity and depth of the census tree by cross-validation on the training rows.

    One row for each setting. The chosen tree is fitted again on all training rows, saved with its
    encoder to ``path``, and measured once on the test rows.
    """
    data = census_data(spark, tables_dir)
    points = class_points(data)
    train, test = points.where("is_train"), points.where("NOT is_train")
    bins = data.profile.max_bins
    settings = cross_validate(train, FOLDS, impurities, depths, bins, concurrent_fits)
    best = settings[0]
    model = TableTree(data.profile, tree_classifier(best.max_depth, bins, best.impurity).fit(train))
    model.save(spark, path or f"{new_output_dir(spark, 'tuned-tree')}/model")
    tests, wrong = wrong_rows(model.tree, test)
    rows = [
        (s.impurity, s.max_depth, s.rows, s.wrong, s.wrong / s.rows if s.rows else None, s is best, wrong / tests if s is best and tests else None)
        for s in settings
    ]
    return spark.createDataFrame(
        rows,
        "impurity string, max_depth int, validation_rows bigint, wrong_rows bigint, validation_error double, chosen boolean, test_error double",
    )


def census_tree_pruning(spark: SparkSession, tables_dir: str, max_depth: int = 10, path: str | None = None) -> DataFrame:
    """Grow a deep census tree, cut branches that don't help on held-out training rows, and compare both.

    A third of the training rows is held out for the pruning. The pruned tree is saved with its encoder
    to ``path``.
    """
    data = census_data(spark, tables_dir)
    points = class_points(data)
    growing, held_out = points.where("is_train AND fold <> 0"), points.where("is_train AND fold = 0")
    out = new_output_dir(spark, "pruned-tree")
    full = tree_classifier(max_depth, data.profile.max_bins).fit(growing)
    full.write().overwrite().save(f"{out}/full")
    small = pruned(spark, f"{out}/full", held_out, f"{out}/cut")
    TableTree(data.profile, small).save(spark, path or f"{out}/model")
    rows = []
    for stage, tree in (("full", full), ("pruned", small)):
        n_held, wrong_held = wrong_rows(tree, held_out)
        n_test, wrong_test = wrong_rows(tree, points.where("NOT is_train"))
        rows.append((stage, tree.numNodes, tree.depth, n_held, wrong_held, n_test, wrong_test, wrong_test / n_test if n_test else None))
    return spark.createDataFrame(
        rows,
        "stage string, nodes int, depth int, pruning_rows bigint, pruning_wrong bigint, test_rows bigint, test_wrong bigint, test_error double",
    )


def census_column_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many more test rows the census tree gets wrong when one column's cells change rows."""
    run = census_fit(spark, tables_dir)
    return column_importance(run.model, run.test, F.md5(F.concat(F.lit("42:"), F.col("line_id").cast("string"))))

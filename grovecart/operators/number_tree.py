"""A decision tree that predicts a number, on a mixed-type delimited table.

The target is a column of numbers. A cell of it that is no number counts as its code among the column's
other such values. All other columns are features, typed and coded as for class trees; columns whose
numbers are names (of a grade, a region) are declared categorical by the caller.
"""

from __future__ import annotations

from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecart.functions.cells import parse_number
from grovecart.operators import encoding as enc
from grovecart.operators.encoding import Profile
from grovecart.operators.table_tree import TableTree, feature_numbers, feature_vectors, load_profile, with_code
from grovecart.session import reliable
from grovecart.sources.text import Header, qcol


def target_last(header: Header, target: str) -> Header:
    """The header with the target moved to the end, where tables have their label."""
    return Header((*[name for name in header.names if name != target], target))


def number_profile(rows: DataFrame, header: Header, categorical: tuple[str, ...] = ()) -> Profile:
    """Profile valid rows whose last header column is the target.

    Fails, naming the columns, if a feature mixes numbers and categories without being declared
    categorical, or if the target or a continuous feature has a NaN or an infinity.
    """
    summary = reliable(enc.cell_summary(rows, header, categorical, classes=False), "cell-summary")
    enc.require_no_mixed(enc.mixed_from_summary(summary, header))
    dictionary = reliable(enc.dictionary_from_summary(summary), "dictionary")
    profile = enc.table_profile(dictionary, header, categorical)
    enc.require_no_nonfinite(enc.nonfinite_from_summary(summary, [*profile.continuous_idx, profile.label_idx]))
    return profile


def with_target(rows: DataFrame, profile: Profile) -> DataFrame:
    """Add ``label``, the target's number."""
    cell = qcol(profile.header.label)
    number = parse_number(cell)
    if profile.arity.get(profile.label_idx):
        rows = with_code(rows, profile, profile.label_idx, enc.token(cell), "_label")
        return rows.withColumn("label", F.coalesce(number, F.col("_label"))).drop("_label")
    return rows.withColumn("label", number)


class NumberTree(TableTree):
    """A fitted regression tree with the profile that encodes its rows."""

    tree: DecisionTreeRegressionModel

    def predict(self, points: DataFrame) -> DataFrame:
        """Encoded rows with ``prediction``, the mean target of the training rows in their leaf."""
        return self.tree.transform(points)

    def score(self, rows: DataFrame) -> DataFrame:
        """Encode rows and predict their targets; they need no target themselves."""
        return self.predict(feature_vectors(feature_numbers(rows, self.profile), self.profile))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NumberTree":
        return cls(load_profile(spark, path), DecisionTreeRegressionModel.load(f"{path}/tree"), path)


def fit_number_tree(points: DataFrame, profile: Profile, max_depth: int = 5, seed: int = 42) -> NumberTree:
    """Fit a tree that reduces the squared error of ``label`` on ``features``."""
    trainer = DecisionTreeRegressor(
        labelCol="label", featuresCol="features", maxDepth=max_depth, maxBins=profile.max_bins, seed=seed
    )
    return NumberTree(profile, trainer.fit(points))


def squared_errors(scored: DataFrame, mean: float) -> DataFrame:
    """One row: number of training and test rows (by ``is_train``) and the root mean squared errors.

    The baseline always predicts ``mean``. An error over no rows is null.
    """
    def error(predicted, of):
        return F.sqrt(F.avg(F.when(of, F.pow(predicted - F.col("label"), 2))))

    train = F.col("is_train")
    return scored.agg(
        F.count_if(train).alias("train_rows"),
        F.count_if(~train).alias("test_rows"),
        error(F.col("prediction"), train).alias("train_rmse"),
        error(F.col("prediction"), ~train).alias("test_rmse"),
        error(F.lit(mean), train).alias("train_baseline_rmse"),
        error(F.lit(mean), ~train).alias("test_baseline_rmse"),
    )

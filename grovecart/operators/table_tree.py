"""A decision tree on a mixed-type delimited table, with its encoder.

A row's cells become numbers in header order: continuous cells are parsed (a
column's single token becomes 0.0), and categorical cells and the class get their
code by a join with the dictionary. The trainer reads each categorical feature's
arity from nominal metadata attached to the feature vectors.

The dictionary is saved beside the tree, so scoring after a reload encodes exactly
as training did.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecart.functions.cells import parse_number
from grovecart.operators import encoding as enc
from grovecart.operators.encoding import Profile
from grovecart.operators.trees import scored, tree_classifier
from grovecart.sources.text import qcol


def with_code(rows: DataFrame, profile: Profile, column: int, cell: Column, out: str) -> DataFrame:
    """Add ``out``, the code of ``cell`` in a column's dictionary; null if it has none."""
    codes = profile.dictionary.where(F.col("col_idx") == column).select(
        F.col("value").alias("_value"), F.col("code").cast("double").alias(out)
    )
    return rows.withColumn("_cell", cell).join(codes, F.col("_cell") == F.col("_value"), "left").drop("_cell", "_value")


def feature_numbers(rows: DataFrame, profile: Profile) -> DataFrame:
    """Add ``_x0``, ``_x1``, ...: each feature's number, null for a value that cannot be encoded.

    Each column is joined with its own tokens, so that Spark sends short dictionaries
    to every task and shuffles long ones.
    """
    for i in range(profile.label_idx):
        cell, out = qcol(profile.header.names[i]), f"_x{i}"
        if profile.arity.get(i):
            rows = with_code(rows, profile, i, enc.token(cell), out)
        if i in profile.continuous_idx:
            number = parse_number(cell)
            rows = rows.withColumn(out, F.coalesce(number, F.col(out)) if profile.arity.get(i) else number)
    return rows


def feature_vectors(numbers: DataFrame, profile: Profile) -> DataFrame:
    """Gather the feature numbers in ``features``, which carries the arities as metadata.

    A value that cannot be encoded fails the job, naming the column. NaN is a number;
    training refuses it by column name.
    """
    names = [f"_x{i}" for i in range(profile.label_idx)]
    cells = [
        F.coalesce(F.col(x), F.raise_error(F.lit(f"cannot encode a value of column {name}")))
        for x, name in zip(names, profile.header.names)
    ]
    return numbers.withColumn("features", array_to_vector(F.array(*cells))).drop(*names).withMetadata(
        "features", feature_metadata(profile)
    )


def with_label(rows: DataFrame, profile: Profile) -> DataFrame:
    """Add ``label``, the class code. A null class or one without a code fails the job."""
    raw = qcol(profile.header.label)
    checked = F.when(raw.isNull(), F.raise_error(F.lit("a null class label is not a class"))).otherwise(raw)
    coded = with_code(rows, profile, profile.label_idx, checked, "_label")
    code = F.coalesce(F.col("_label"), F.raise_error(F.lit("a class label without a code")))
    classes = {"ml_attr": {"type": "nominal", "name": "label", "num_vals": profile.arity.get(profile.label_idx, 0)}}
    return coded.withColumn("label", code).drop("_label").withMetadata("label", classes)


def encoded(rows: DataFrame, profile: Profile) -> DataFrame:
    """Rows with ``features``, and with ``label`` where they carry a class."""
    if profile.header.label in rows.columns:
        rows = with_label(rows, profile)
    return feature_vectors(feature_numbers(rows, profile), profile)


def feature_metadata(profile: Profile) -> dict:
    """ML attribute metadata for the assembled vector: categorical columns as nominal.

    The trainer reads each categorical feature's arity from this metadata, so the
    category sets it considers are exactly the dictionary's.
    """
    numeric, nominal = [], []
    for i in range(profile.label_idx):
        name = profile.header.names[i]
        if i in profile.categorical_idx:
            nominal.append({"idx": i, "name": name, "num_vals": profile.arity[i]})
        else:
            numeric.append({"idx": i, "name": name})
    attrs = {}
    if numeric:
        attrs["numeric"] = numeric
    if nominal:
        attrs["nominal"] = nominal
    return {"ml_attr": {"attrs": attrs, "num_attrs": profile.label_idx}}


@dataclass
class TableTree:
    """A fitted tree with the profile that encodes its rows."""

    profile: Profile
    tree: DecisionTreeClassificationModel
    path: str | None = None

    @property
    def tree_path(self) -> str:
        if self.path is None:
            raise ValueError("the model has not been saved")
        return f"{self.path}/tree"

    def predict(self, points: DataFrame) -> DataFrame:
        """Encoded rows with ``prediction``, ``probability`` (of the prediction) and ``leaf``."""
        return scored(self.tree, points)

    def score(self, rows: DataFrame) -> DataFrame:
        """Encode rows and predict their classes."""
        return self.predict(encoded(rows, self.profile))

    def save(self, spark: SparkSession, path: str, mode: str = "overwrite") -> "TableTree":
        """Save tree, dictionary and profile under ``path``, replacing them unless ``mode`` is ``error``."""
        writer = self.tree.write()
        (writer.overwrite() if mode == "overwrite" else writer).save(f"{path}/tree")
        self.profile.dictionary.write.mode(mode).parquet(f"{path}/dictionary")
        profile = spark.createDataFrame([(self.profile.to_json(),)], "value string")
        profile.coalesce(1).write.mode(mode).text(f"{path}/profile")
        self.path = path
        return self

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TableTree":
        """Reload a saved model with its dictionary and profile."""
        return cls(load_profile(spark, path), DecisionTreeClassificationModel.load(f"{path}/tree"), path)


def load_profile(spark: SparkSession, path: str) -> Profile:
    """The profile saved beside a tree, with its dictionary."""
    return Profile.from_json(spark.read.text(f"{path}/profile").first().value, spark.read.parquet(f"{path}/dictionary"))


def fit_table_tree(
    train_rows: DataFrame,
    profile: Profile,
    max_depth: int = 5,
    max_bins: int | None = None,
    impurity: str = "gini",
    seed: int = 42,
) -> TableTree:
    """Encode training rows and fit a tree on them.

    ``max_bins`` defaults to the profile's (the largest arity, at least 2); a
    smaller value than the largest categorical arity is rejected, never silently
    raised.
    """
    bins = profile.max_bins if max_bins is None else max_bins
    largest = max([0, *(profile.arity[i] for i in profile.categorical_idx)])
    if bins < largest:
        raise ValueError(f"max_bins {bins} is below the largest category count {largest}")
    points = encoded(train_rows, profile).select("label", "features")
    return TableTree(profile, tree_classifier(max_depth, bins, impurity, seed).fit(points))


def profile_rows(rows: DataFrame, header, categorical: tuple[str, ...] = ()) -> tuple[DataFrame, Profile]:
    """Dictionary and profile of valid rows of any headered table.

    Fails when a feature column mixes numbers with two or more tokens and is not
    listed in ``categorical``.
    """
    enc.require_no_mixed_columns(rows, header, categorical)
    cells = enc.categorical_cells(rows, header, categorical)
    dictionary = enc.category_dictionary(enc.distinct_categories(cells))
    return dictionary, enc.table_profile(dictionary, header, categorical)


def encode_rows(rows: DataFrame, profile: Profile) -> DataFrame:
    """``line_id, label, features array<double>`` for valid rows of a profiled table.

    ``features`` carries the arity of each categorical column as metadata.
    """
    out = encoded(rows, profile).select("line_id", "label", vector_to_array("features").alias("features"))
    return out.withMetadata("features", feature_metadata(profile))


def node_split_names(model: TableTree, node) -> tuple[str | None, list[str] | None]:
    """A node's split column name and, for categorical splits, its left-going category names."""
    p = model.profile
    if node.is_leaf:
        return None, None
    name = p.header.names[node.feature]
    if node.categories is None:
        return name, None
    vocab = p.tokens(node.feature)
    return name, [vocab[c] for c in node.categories]


def leaf_rules(model: TableTree, nodes: list) -> list[tuple[int, str, str]]:
    """``(leaf, rule, predicted)`` per leaf, in original column, category and class names.

    Conditions are joined with `` and ``: ``age <= 24.5`` / ``age > 24.5`` for a
    threshold, ``job in {a,b}`` / ``job not in {a,b}`` for a category set (names
    in code order); the form follows the split's type.
    """
    by_path = {n.path: n for n in nodes}
    out = []
    for leaf in (n for n in nodes if n.is_leaf):
        conds = []
        for depth in range(len(leaf.path)):
            parent = by_path[leaf.path[:depth]]
            went_left = leaf.path[depth] == "L"
            name, cats = node_split_names(model, parent)
            if cats is None:
                conds.append(f"{name} {'<=' if went_left else '>'} {parent.threshold}")
            else:
                conds.append(f"{name} {'in' if went_left else 'not in'} {{{','.join(cats)}}}")
        out.append((leaf.leaf, " and ".join(conds), model.profile.labels[leaf.prediction]))
    return out

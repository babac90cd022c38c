"""Census jobs: raw headered CSV lines to dictionaries, a fitted tree and scored rows.

The flow: scan the lines (``census_text``), drop every header copy, keep rows
with the header's width, find the token cells, number each column's tokens in
code-point order, profile the columns, split rows by a seeded key hash, fit a
Gini tree on the training rows with arities and ``max_bins`` from the data, and
score, evaluate and describe it. Dictionaries and class count come from all
valid rows, before the split.

Parsed rows and dictionaries are checkpointed to shared storage, and the fitted
model is saved there too, so later jobs read them back instead of recomputing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecart.functions.cells import six_places
from grovecart.functions.split import is_train_row
from grovecart.operators import encoding as enc
from grovecart.operators import trees as tr
from grovecart.operators.drift import column_drift
from grovecart.operators.table_tree import (
    TableTree,
    encode_rows,
    feature_numbers,
    feature_vectors,
    fit_table_tree,
    leaf_rules,
    node_split_names,
)
from grovecart.session import lines_table, memo, new_output_dir, reliable, table, table_version
from grovecart.sources import text as src
from grovecart.sources.writers import read_report_csv, write_report_csv, write_token_lines

CENSUS = "census_text"
APPLICANTS = "applicant_text"


@dataclass
class CensusData:
    """Parsed census rows and their dictionary."""

    lines: DataFrame
    header: src.Header
    scanned: DataFrame
    valid: DataFrame
    cells: DataFrame
    summary: DataFrame
    dictionary: DataFrame
    categorical: tuple[str, ...] = ()

    @cached_property
    def profile(self) -> enc.Profile:
        """The columns with their numbers of categories."""
        return enc.table_profile(self.dictionary, self.header, self.categorical)


def census_data(spark: SparkSession, tables_dir: str, categorical: tuple[str, ...] = ()) -> CensusData:
    """Scan, clean, type and dictionary-code the census lines (once for each version of the table)."""

    def build() -> CensusData:
        lines = lines_table(spark, tables_dir, CENSUS)
        header = src.read_header(table(spark, tables_dir, CENSUS))
        rows, _ = src.read_delimited(lines, header)
        valid = reliable(src.parse_valid_rows(lines, header))
        cells = enc.categorical_cells(valid, header, categorical)
        summary = reliable(enc.cell_summary(valid, header, categorical))
        dictionary = reliable(enc.dictionary_from_summary(summary))
        return CensusData(lines, header, rows, valid, cells, summary, dictionary, categorical)

    return memo(spark, ("census", tables_dir, table_version(spark, tables_dir, CENSUS), categorical), build)


@dataclass
class CensusRun:
    """A fitted, saved census tree with its training and test rows."""

    data: CensusData
    model: TableTree
    train: DataFrame
    test: DataFrame
    out_dir: str


def census_fit(
    spark: SparkSession, tables_dir: str, max_depth: int = 5, categorical: tuple[str, ...] = ()
) -> CensusRun:
    """Validate, split and fit the census tree; save it under a fresh shared folder."""

    def build() -> CensusRun:
        data = census_data(spark, tables_dir, categorical)
        enc.require_no_mixed(enc.mixed_from_summary(data.summary, data.header))
        enc.require_no_nonfinite(enc.nonfinite_from_summary(data.summary, data.profile.continuous_idx))
        split = data.valid.withColumn("is_train", is_train_row(F.col("line_id")))
        train = split.where(F.col("is_train")).drop("is_train")
        test = split.where(~F.col("is_train")).drop("is_train")
        out = new_output_dir(spark, "census")
        model = fit_table_tree(train, data.profile, max_depth=max_depth).save(spark, f"{out}/model")
        return CensusRun(data, model, train, test, out)

    version = table_version(spark, tables_dir, CENSUS)
    return memo(spark, ("census-fit", tables_dir, version, max_depth, categorical), build)


# ---------------------------------------------------------------- scanning


def read_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The census lines as 15 named string columns plus ``line_id, field_count``."""
    header = src.read_header(table(spark, tables_dir, CENSUS))
    rows, _ = src.read_delimited(lines_table(spark, tables_dir, CENSUS), header)
    return rows


def drop_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scanned census rows without any copy of the header line."""
    header = src.read_header(table(spark, tables_dir, CENSUS))
    rows, _ = src.read_delimited(lines_table(spark, tables_dir, CENSUS), header)
    return src.drop_header_rows(rows, header)


def malformed_census_lines(
    spark: SparkSession, tables_dir: str, path: str | None = None, mode: str = "overwrite"
) -> DataFrame:
    """Census lines whose field count differs from the header's, written to a quarantine table."""
    header = src.read_header(table(spark, tables_dir, CENSUS))
    bad = src.malformed_lines(lines_table(spark, tables_dir, CENSUS), header)
    target = path or f"{new_output_dir(spark, 'quarantine')}/malformed"
    bad.write.mode(mode).parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- dictionaries


def categorical_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token cell of the valid census rows."""
    return census_data(spark, tables_dir).cells


def distinct_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (column, value) token pairs (read from the dictionary table)."""
    return census_data(spark, tables_dir).dictionary.select("col_idx", "col_name", "value")


def column_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each column's sorted distinct tokens."""
    return enc.column_vocabulary(census_data(spark, tables_dir).dictionary.drop("code"))


def category_dictionary(
    spark: SparkSession, tables_dir: str, path: str | None = None, mode: str = "overwrite"
) -> DataFrame:
    """The code of every token per column; written as a table reused when scoring."""
    d = census_data(spark, tables_dir).dictionary
    target = path or f"{new_output_dir(spark, 'dictionary')}/dictionary"
    d.write.mode(mode).parquet(target)
    return spark.read.parquet(target)


def feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: arity, kind and the max_bins the trainer needs."""
    data = census_data(spark, tables_dir)
    return enc.feature_profile(data.dictionary, data.header)


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid census rows per class (read from the cell summary)."""
    data = census_data(spark, tables_dir)
    label = data.header.width - 1
    counts = data.summary.where(F.col("col_idx") == label).select(F.col("tok").alias("label"), F.col("cells").alias("rows"))
    codes = data.dictionary.where(F.col("col_idx") == label).select(F.col("value").alias("label"), "code")
    return counts.join(codes, "label", "left").select("label", "code", "rows")


def column_arity_estimate(spark: SparkSession, tables_dir: str, cap: int = 1000) -> DataFrame:
    """Estimated distinct values per column, flagged above the cap."""
    lines, header = lines_table(spark, tables_dir, CENSUS), src.read_header(table(spark, tables_dir, CENSUS))
    return enc.column_arity_estimate(src.parse_valid_rows(lines, header), header, cap)


def mixed_type_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature columns mixing numbers with two or more tokens."""
    data = census_data(spark, tables_dir)
    return enc.mixed_from_summary(data.summary, data.header)


def nonfinite_numeric_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NaN or infinite cells in continuous feature columns."""
    data = census_data(spark, tables_dir)
    return enc.nonfinite_from_summary(data.summary, data.profile.continuous_idx)


def applicant_rows(spark: SparkSession, tables_dir: str, header: src.Header) -> tuple[DataFrame, src.Header]:
    """Applicant lines parsed like census lines, without the label column."""
    lines = lines_table(spark, tables_dir, APPLICANTS)
    app_header = src.read_header(table(spark, tables_dir, APPLICANTS))
    if app_header.names != header.names[:-1]:
        raise ValueError(f"applicant header {app_header.names} does not match the census features")
    return src.parse_valid_rows(lines, app_header), app_header


def unseen_category_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicant cells of categorical columns whose value the census dictionary lacks."""
    data = census_data(spark, tables_dir)
    rows, app_header = applicant_rows(spark, tables_dir, data.header)
    return enc.unseen_category_tokens(rows, app_header, data.dictionary, data.profile.categorical_idx)


def applicant_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each column of the applicants lies from the rows that the census tree was trained on."""
    data = census_data(spark, tables_dir)
    rows, app_header = applicant_rows(spark, tables_dir, data.header)
    train = data.valid.where(is_train_row(F.col("line_id")))
    drift = column_drift(train, rows, app_header, data.profile.categorical_idx)
    return drift.withColumnsRenamed({"earlier_cells": "training_cells", "later_cells": "applicant_cells"})


# ---------------------------------------------------------------- encoding


def encode_class_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid row's class name replaced by its code."""
    data = census_data(spark, tables_dir)
    return enc.encode_class_label(data.valid, data.dictionary, data.header)


def encode_numeric_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regression target: the label's number, else its non-numeric code."""
    data = census_data(spark, tables_dir)
    return enc.encode_numeric_target(data.valid, data.header)


def encode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid row as a label code and a 14-value feature vector."""
    data = census_data(spark, tables_dir)
    enc.require_no_mixed(enc.mixed_from_summary(data.summary, data.header))
    return encode_rows(data.valid, data.profile)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid row with its seeded hash split flag."""
    data = census_data(spark, tables_dir)
    return data.valid.select("line_id", is_train_row(F.col("line_id")).alias("is_train"))


def decode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label codes mapped back to class names."""
    data = census_data(spark, tables_dir)
    coded = enc.encode_class_label(data.valid, data.dictionary, data.header)
    names = data.dictionary.where(F.col("col_idx") == data.header.width - 1)
    names = names.select(F.col("code").cast("double").alias("label"), F.col("value").alias("name"))
    return coded.join(names, "label", "left").select("line_id", F.col("label").alias("code"), "name")


def write_category_tokens(
    spark: SparkSession,
    tables_dir: str,
    path: str | None = None,
    distinct: bool = True,
    mode: str = "overwrite",
) -> DataFrame:
    """Write token cells as 'index_value' text lines and read the folder back.

    Distinct lines come straight from the dictionary table; all cells (repeats
    kept) come from the cells of the valid rows.
    """
    data = census_data(spark, tables_dir)
    target = path or f"{new_output_dir(spark, 'tokens')}/tokens"
    if distinct:
        return write_token_lines(data.dictionary, target, False, mode)
    return write_token_lines(data.cells, target, False, mode)


# ---------------------------------------------------------------- training and scoring


def train_table_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Describe the fitted census tree: rows, classes, bins, categorical count, depth, nodes."""
    run = census_fit(spark, tables_dir)
    tree = run.model.tree
    p = run.model.profile
    return run.train.agg(F.count("*").cast("bigint").alias("train_rows")).select(
        "train_rows",
        F.lit(len(p.labels)).alias("num_classes"),
        F.lit(p.max_bins).alias("max_bins"),
        F.lit(len(p.categorical_idx)).alias("categorical_features"),
        F.lit(tree.depth).alias("tree_depth"),
        F.lit(tree.numNodes).alias("num_nodes"),
    )


def _scored_test(run: CensusRun) -> DataFrame:
    return run.model.score(run.test)


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class code beside the actual code, per test row."""
    return _scored_test(census_fit(spark, tables_dir)).select("line_id", "label", "prediction")


def predict_with_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class code with the leaf's share of that class, per test row."""
    return _scored_test(census_fit(spark, tables_dir)).select(
        "line_id", "label", "prediction", "probability"
    )


def report_rows(run: CensusRun, scored: DataFrame, with_actual: bool = True) -> DataFrame:
    """``line_id, actual, predicted, probability`` of scored rows, with class names and six decimals."""
    names = F.array(*[F.lit(x) for x in run.model.profile.labels])
    actual = src.qcol(run.model.profile.header.label) if with_actual else F.lit(None).cast("string")
    return scored.select(
        "line_id",
        actual.alias("actual"),
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"),
        six_places(F.col("probability")).alias("probability"),
    )


def prediction_report(spark: SparkSession, tables_dir: str, with_actual: bool = True) -> DataFrame:
    """Human-readable scoring of the test rows."""
    run = census_fit(spark, tables_dir)
    return report_rows(run, _scored_test(run), with_actual)


def misclassified_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows whose predicted class differs from the actual class."""
    return predict(spark, tables_dir).where(F.col("prediction") != F.col("label"))


def holdout_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out error of the census tree in one pass."""
    return tr.holdout_error(predict(spark, tables_dir))


def majority_baseline_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of always predicting the most frequent training class."""
    run = census_fit(spark, tables_dir)
    label = src.qcol(run.model.profile.header.label)
    counts = run.train.groupBy(label.alias("name")).count().collect()
    codes = {name: i for i, name in enumerate(run.model.profile.labels)}
    best = min(counts, key=lambda r: (-r["count"], codes[r["name"]])).name if counts else None
    wrong = F.count_if(~label.eqNullSafe(F.lit(best))).cast("bigint")
    total = F.count("*").cast("bigint")
    return run.test.agg(
        F.lit(best).cast("string").alias("majority"),
        total.alias("test_rows"),
        wrong.alias("wrong_rows"),
        F.try_divide(wrong.cast("double"), total.cast("double")).alias("error"),
    )


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual by predicted class counts on the test rows."""
    return (
        prediction_report(spark, tables_dir)
        .groupBy("actual", "predicted")
        .agg(F.count("*").cast("bigint").alias("rows"))
    )


def write_predictions(
    spark: SparkSession, tables_dir: str, path: str | None = None, mode: str = "overwrite"
) -> DataFrame:
    """Write the prediction report as CSV lines without trimming and read them back."""
    report = prediction_report(spark, tables_dir)
    target = path or f"{new_output_dir(spark, 'predictions')}/report"
    write_report_csv(report, target, mode)
    return read_report_csv(spark, target)


def score_with_saved_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Score the test rows with the model reloaded from shared storage in a new session.

    The model is saved to ``path`` if one is given, replacing a model there.
    """
    run = census_fit(spark, tables_dir)
    if path:
        replace(run.model).save(spark, path)
    fresh = spark.newSession()
    reloaded = TableTree.load(fresh, path or run.model.path)
    test = fresh.read.parquet(_test_rows_path(run))
    out = reloaded.score(test)
    return out.select(
        "line_id",
        F.col("label").alias("label_code"),
        "prediction",
        "probability",
    )


def _test_rows_path(run: CensusRun) -> str:
    target = f"{run.out_dir}/test_rows"
    run.test.write.mode("overwrite").parquet(target)
    return target


def score_applicants_saved_model(
    spark: SparkSession,
    tables_dir: str,
    path: str | None = None,
    rejected_path: str | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Score unlabelled applicant lines with the saved census model, in a fresh session.

    Rows with a category the saved dictionary lacks, or a wrong field count, are
    written to the rejected table with the reason and not scored.
    """
    run = census_fit(spark, tables_dir)
    fresh = spark.newSession()
    model = TableTree.load(fresh, run.model.path)
    out = path or f"{run.out_dir}/applicants/scored"
    rejected = rejected_path or f"{run.out_dir}/applicants/rejected"
    scored, bad = score_applicant_lines(model, lines_table(fresh, tables_dir, APPLICANTS))
    bad.write.mode(mode).parquet(rejected)
    scored.write.mode(mode).parquet(out)
    return fresh.read.parquet(out)


def score_applicant_lines(
    model: TableTree, lines: DataFrame, first_line_no: int | None = 1
) -> tuple[DataFrame, DataFrame]:
    """Parse and score applicant lines; returns ``(scored, rejected)``.

    ``scored`` has ``line_id, predicted, probability``; ``rejected`` has
    ``line_id, reason`` for wrong field counts and cells the model cannot encode.
    """
    p = model.profile
    features = src.Header(p.header.names[:-1])
    scanned = src.scan_fields(lines, first_line_no)
    width_bad = scanned.where(F.col("field_count") != F.lit(features.width)).select(
        "line_id", F.concat(F.lit("field count "), F.col("field_count").cast("string")).alias("reason")
    )
    ok = src.fields_to_columns(
        scanned.where((F.col("field_count") == F.lit(features.width)) & ~src.is_header_fields(features)),
        features,
    )
    numbers = feature_numbers(ok, p)
    infinite = F.lit(float("inf"))
    reason = F.coalesce(
        *[F.when(F.col(f"_x{i}").isNull(), F.lit(f"unseen value in {p.header.names[i]}")) for i in range(p.label_idx)],
        *[
            F.when(F.isnan(f"_x{i}") | (F.abs(f"_x{i}") == infinite), F.lit(f"not a finite number in {p.header.names[i]}"))
            for i in p.continuous_idx
        ],
    )
    flagged = numbers.withColumn("reason", reason)
    unseen = flagged.where(F.col("reason").isNotNull()).select("line_id", "reason")
    clean = flagged.where(F.col("reason").isNull()).drop("reason")
    names = F.array(*[F.lit(x) for x in p.labels])
    scored = model.predict(feature_vectors(clean, p)).select(
        "line_id",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"),
        six_places(F.col("probability")).alias("probability"),
    )
    return scored, width_bad.unionByName(unseen)


# ---------------------------------------------------------------- describing the tree


def _nodes(spark: SparkSession, run: CensusRun) -> list[tr.Node]:
    return tr.read_nodes(spark, run.model.tree_path)


def tree_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per node of the fitted census tree, with training rows reaching it."""
    run = census_fit(spark, tables_dir)
    nodes = _nodes(spark, run)
    labels = run.model.profile.labels
    rows = []
    for n in nodes:
        feature, cats = node_split_names(run.model, n)
        rows.append((n.path, len(n.path), n.is_leaf, feature, n.threshold, cats, labels[n.prediction]))
    table_ = spark.createDataFrame(
        rows,
        "path string, depth int, is_leaf boolean, feature string, threshold double, "
        "categories array<string>, prediction string",
    )
    counts = tr.leaf_counts(run.model.score(run.train))
    return F.broadcast(table_).join(tr.node_rows(spark, nodes, counts), "path", "left").select(
        "path", "depth", "is_leaf", "feature", "threshold", "categories", "prediction",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def tree_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One readable rule per leaf with training rows covered and correct."""
    run = census_fit(spark, tables_dir)
    nodes = _nodes(spark, run)
    rules = spark.createDataFrame(leaf_rules(run.model, nodes), "leaf int, rule string, predicted string")
    counts = tr.leaf_counts(run.model.score(run.train))
    return F.broadcast(rules).join(counts, "leaf", "left").select(
        "leaf",
        "rule",
        "predicted",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows_covered"),
        F.coalesce(F.col("rows_correct"), F.lit(0)).cast("bigint").alias("rows_correct"),
    )


def tree_node_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows where routing through the node table disagrees with the model (none expected)."""
    from pyspark.ml.functions import vector_to_array

    run = census_fit(spark, tables_dir)
    nodes = _nodes(spark, run)
    leaves = {n.path: n for n in nodes if n.is_leaf}
    scored = run.model.score(run.test).withColumn("_x", vector_to_array("features"))
    path = tr.route_expression(nodes, lambda i: F.get(F.col("_x"), i))
    leaf_class = F.create_map(*[x for n in leaves.values() for x in (F.lit(n.path), F.lit(float(n.prediction)))])
    leaf_prob = F.create_map(*[x for n in leaves.values() for x in (F.lit(n.path), F.lit(n.probability))])
    routed = scored.withColumn("_path", path)
    rc = F.element_at(leaf_class, F.col("_path"))
    rp = F.element_at(leaf_prob, F.col("_path"))
    def text(c, p):
        return F.concat(c.cast("string"), F.lit(":"), six_places(p))

    return routed.select(
        "line_id",
        text(rc, rp).alias("routed"),
        text(F.col("prediction"), F.col("probability")).alias("scored"),
        rc.alias("_rc"),
        rp.alias("_rp"),
    ).where(
        (F.col("_rc") != F.col("prediction")) | (F.abs(F.col("_rp") - F.col("probability")) > 1e-12)
    ).drop("_rc", "_rp")


# ---------------------------------------------------------------- the whole flow


def census_tree_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole census flow and write every artifact under ``out_dir``.

    Writes the quarantined lines, the category token lines, the model with its
    dictionary, the scored test rows, the prediction report as CSV, and the hold-out
    error and tree rules tables. Returns the prediction report of the test rows.
    The artifact writes do not depend on each other, so they are submitted as
    concurrent Spark jobs.
    """
    run = census_fit(spark, tables_dir)
    out = out_dir or run.out_dir
    label = src.qcol(run.model.profile.header.label)
    _scored_test(run).select("line_id", label, "label", "prediction", "probability").write.mode("overwrite").parquet(f"{out}/scored")
    scored = spark.read.parquet(f"{out}/scored")
    report = report_rows(run, scored)
    writes = [
        lambda: malformed_census_lines(spark, tables_dir, f"{out}/quarantine"),
        lambda: write_category_tokens(spark, tables_dir, f"{out}/tokens", distinct=True),
        lambda: out == run.out_dir or replace(run.model).save(spark, f"{out}/model"),
        lambda: write_report_csv(report, f"{out}/report"),
        lambda: tr.holdout_error(scored).write.mode("overwrite").parquet(f"{out}/holdout_error"),
        lambda: tree_rules(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/tree_rules"),
    ]
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(w) for w in writes]:
            done.result()
    return report


# ---------------------------------------------------------------- reference SQL
#
# DuckDB restatements of the census jobs over ``census_text`` and
# ``applicant_text``. The column names are the header every census file starts
# with; the applicant files carry the same header without the last column.

CENSUS_HEADER = (
    "age", "workclass", "fnlwgt", "education", "educationnum", "maritalstatus", "occupation",
    "relationship", "race", "sex", "capitalgain", "capitalloss", "hoursperweek", "nativecountry",
    "income",
)

_FIELD_RE = ',( *"(?:[^"]|"")*"[^,]*|[^,]*)'
_QUOTED_RE = '(?s)^( *)"((?:[^"]|"")*)"(.*)$'
_SPECIAL_RE = "[\\x00-\\x20]*[+-]?(NaN|Infinity)[\\x00-\\x20]*"


def _sql_number(v: str) -> str:
    cast = f"TRY_CAST({v} AS DOUBLE)"
    return (
        f"(CASE WHEN {cast} IS NOT NULL AND (isfinite({cast}) OR "
        f"regexp_full_match({v}, '{_SPECIAL_RE}')) THEN {cast} END)"
    )


def _sql_is_number(v: str) -> str:
    return f"({_sql_number(v)} IS NOT NULL)"


def _scan_sql(source: str) -> str:
    unquote = (
        f"lambda x: CASE WHEN regexp_matches(x, '{_QUOTED_RE}') THEN "
        f"regexp_extract(x, '{_QUOTED_RE}', 1) || replace(regexp_extract(x, '{_QUOTED_RE}', 2), '\"\"', '\"') || "
        f"regexp_extract(x, '{_QUOTED_RE}', 3) ELSE x END"
    )
    return f"""SELECT line_id, source_file, line_no, text, fields, CAST(len(fields) AS INTEGER) AS field_count
FROM (
  SELECT line_id, source_file, line_no, text,
         list_transform(regexp_extract_all(',' || text, '{_FIELD_RE}', 1), {unquote}) AS fields
  FROM (SELECT *, regexp_replace(line, '\\r$', '') AS text FROM {source} WHERE line_no <> 1)
  WHERE text <> ''
)"""


def _rows_sql(source: str, names: tuple[str, ...]) -> str:
    cols = ", ".join(f"fields[{i + 1}] AS {n}" for i, n in enumerate(names))
    return f"SELECT line_id, field_count, {cols} FROM ({_scan_sql(source)})"


def _not_header(names: tuple[str, ...]) -> str:
    same = " AND ".join(f"{n} IS NOT DISTINCT FROM '{n}'" for n in names)
    return f"NOT coalesce(field_count = {len(names)} AND {same}, false)"


def _clean_sql(source: str, names: tuple[str, ...]) -> str:
    return f"SELECT * FROM ({_rows_sql(source, names)}) WHERE {_not_header(names)}"


def _valid_sql(source: str, names: tuple[str, ...]) -> str:
    return f"SELECT * FROM ({_clean_sql(source, names)}) WHERE field_count = {len(names)}"


def _long_sql(valid: str, names: tuple[str, ...], idx: range | list[int]) -> str:
    parts = [
        f"SELECT line_id, {i} AS col_idx, '{names[i]}' AS col_name, {names[i]} AS value FROM valid"
        for i in idx
    ]
    return f"WITH valid AS ({valid}) " + " UNION ALL ".join(parts)


_H = CENSUS_HEADER
_LABEL = len(_H) - 1
_VALID = _valid_sql("census_text", _H)
_TOKEN = "coalesce(value, '')"
_CELLS = (
    f"SELECT line_id, CAST(col_idx AS INTEGER) AS col_idx, col_name, coalesce(value, '') AS value "
    f"FROM ({_long_sql(_VALID, _H, range(len(_H)))}) "
    f"WHERE col_idx = {_LABEL} OR NOT {_sql_is_number(_TOKEN)}"
)
_DISTINCT = f"SELECT DISTINCT col_idx, col_name, value FROM ({_CELLS})"
_DICTIONARY = (
    f"SELECT col_idx, col_name, value, "
    f"CAST(row_number() OVER (PARTITION BY col_idx ORDER BY value) - 1 AS INTEGER) AS code "
    f"FROM ({_DISTINCT})"
)
_HEADER_ROWS = " UNION ALL ".join(f"SELECT {i} AS col_idx, '{n}' AS col_name" for i, n in enumerate(_H))
_PROFILE = f"""SELECT CAST(h.col_idx AS INTEGER) AS col_idx, h.col_name,
       CAST(coalesce(a.arity, 0) AS INTEGER) AS arity, h.col_idx = {_LABEL} AS is_label,
       coalesce(a.arity, 0) > 1 AND h.col_idx <> {_LABEL} AS is_categorical,
       CAST(greatest(2, max(coalesce(a.arity, 0)) OVER ()) AS INTEGER) AS max_bins
FROM ({_HEADER_ROWS}) h
LEFT JOIN (SELECT col_idx, count(*) AS arity FROM ({_DISTINCT}) GROUP BY col_idx) a USING (col_idx)"""

READ_DELIMITED_SQL = _rows_sql("census_text", _H)
DROP_HEADER_ROWS_SQL = _clean_sql("census_text", _H)
MALFORMED_CENSUS_LINES_SQL = (
    f"SELECT line_id, source_file, line_no, field_count, text AS line FROM ({_scan_sql('census_text')}) "
    f"WHERE field_count <> {len(_H)}"
)
CATEGORICAL_CELLS_SQL = _CELLS
DISTINCT_CATEGORIES_SQL = _DISTINCT
COLUMN_VOCABULARY_SQL = (
    f"SELECT col_idx, col_name, list_sort(list(value)) AS vocab, CAST(count(*) AS INTEGER) AS size "
    f"FROM ({_DISTINCT}) GROUP BY col_idx, col_name"
)
CATEGORY_DICTIONARY_SQL = _DICTIONARY
FEATURE_PROFILE_SQL = _PROFILE
CLASS_COUNTS_SQL = f"""SELECT v.income AS label, d.code, CAST(count(*) AS BIGINT) AS rows
FROM ({_VALID}) v LEFT JOIN (SELECT value, code FROM ({_DICTIONARY}) WHERE col_idx = {_LABEL}) d
  ON d.value = v.income
GROUP BY v.income, d.code"""
MIXED_TYPE_COLUMNS_SQL = f"""WITH c AS (
  SELECT CAST(col_idx AS INTEGER) AS col_idx, col_name, coalesce(value, '') AS tok,
         {_sql_is_number("coalesce(value, '')")} AS num
  FROM ({_long_sql(_VALID, _H, range(_LABEL))})
)
SELECT col_idx, col_name, CAST(count(*) FILTER (WHERE num) AS BIGINT) AS numeric_cells,
       CAST(count(DISTINCT tok) FILTER (WHERE NOT num) AS BIGINT) AS distinct_tokens,
       list_sort(list(DISTINCT tok) FILTER (WHERE NOT num)) AS tokens
FROM c GROUP BY col_idx, col_name
HAVING count(*) FILTER (WHERE num) > 0 AND count(DISTINCT tok) FILTER (WHERE NOT num) >= 2"""
NONFINITE_NUMERIC_CELLS_SQL = f"""WITH c AS (
  SELECT line_id, CAST(col_idx AS INTEGER) AS col_idx, col_name, {_sql_number('value')} AS x
  FROM ({_long_sql(_VALID, _H, range(_LABEL))})
)
SELECT col_idx, col_name, CAST(count(*) AS BIGINT) AS bad_cells, CAST(min(line_id) AS BIGINT) AS first_line_id
FROM c JOIN ({_PROFILE}) p USING (col_idx, col_name)
WHERE NOT p.is_categorical AND (isnan(x) OR isinf(x))
GROUP BY col_idx, col_name"""
_A = _H[:-1]
_APPLICANTS = _valid_sql("applicant_text", _A)
UNSEEN_CATEGORY_TOKENS_SQL = f"""WITH a AS (
  SELECT line_id, CAST(col_idx AS INTEGER) AS col_idx, col_name, coalesce(value, '') AS value
  FROM ({_long_sql(_APPLICANTS, _A, range(len(_A)))})
)
SELECT a.col_idx, a.col_name, a.value, CAST(count(*) AS BIGINT) AS rows,
       CAST(min(a.line_id) AS BIGINT) AS first_line_id
FROM a JOIN ({_PROFILE}) p ON p.col_idx = a.col_idx AND p.is_categorical
WHERE NOT EXISTS (SELECT 1 FROM ({_DICTIONARY}) d WHERE d.col_idx = a.col_idx AND d.value = a.value)
GROUP BY a.col_idx, a.col_name, a.value"""
_TRAINING = (
    f"SELECT * FROM ({_VALID}) "
    "WHERE (('0x' || substr(md5('42:' || CAST(line_id AS VARCHAR)), 1, 8))::UBIGINT % 100) < 70"
)
APPLICANT_DRIFT_SQL = f"""WITH kinds AS MATERIALIZED (
  SELECT col_idx, col_name, is_categorical FROM ({_PROFILE}) WHERE NOT is_label
),
cells AS (
  SELECT col_idx, value, {_sql_number('value')} AS x, 1 AS n1, 0 AS n2 FROM ({_long_sql(_TRAINING, _H, range(_LABEL))})
  UNION ALL
  SELECT col_idx, value, {_sql_number('value')} AS x, 0 AS n1, 1 AS n2 FROM ({_long_sql(_APPLICANTS, _A, range(_LABEL))})
),
counts AS (
  SELECT col_idx, is_categorical, CASE WHEN is_categorical THEN coalesce(value, '') END AS word,
         CASE WHEN NOT is_categorical THEN x END AS x, sum(n1) AS n1, sum(n2) AS n2
  FROM cells JOIN kinds USING (col_idx) WHERE is_categorical OR isfinite(x) GROUP BY 1, 2, 3, 4
),
shares AS (
  SELECT *, n1 / sum(n1) OVER c AS p1, n2 / sum(n2) OVER c AS p2,
         sum(n1) OVER upto / sum(n1) OVER c AS c1, sum(n2) OVER upto / sum(n2) OVER c AS c2
  FROM counts WINDOW c AS (PARTITION BY col_idx), upto AS (PARTITION BY col_idx ORDER BY x)
)
SELECT k.col_name, k.is_categorical, CAST(coalesce(sum(n1), 0) AS BIGINT) AS training_cells,
       CAST(coalesce(sum(n2), 0) AS BIGINT) AS applicant_cells,
       CASE WHEN k.is_categorical THEN sum(abs(p1 - p2)) / 2 ELSE max(abs(c1 - c2)) END AS distance
FROM kinds k LEFT JOIN shares s USING (col_idx) GROUP BY k.col_name, k.is_categorical"""
ENCODE_CLASS_LABEL_SQL = f"""SELECT v.line_id, CAST(d.code AS DOUBLE) AS label
FROM ({_VALID}) v LEFT JOIN (SELECT value, code FROM ({_DICTIONARY}) WHERE col_idx = {_LABEL}) d
  ON d.value = v.income"""
ENCODE_NUMERIC_TARGET_SQL = f"""WITH v AS (SELECT line_id, coalesce(income, '') AS y FROM ({_VALID})),
t AS (
  SELECT y, row_number() OVER (ORDER BY y) - 1 AS code
  FROM (SELECT DISTINCT y FROM v WHERE NOT {_sql_is_number('y')})
)
SELECT v.line_id, coalesce({_sql_number('v.y')}, CAST(t.code AS DOUBLE)) AS target
FROM v LEFT JOIN t USING (y)"""
TRAIN_TEST_SPLIT_SQL = (
    "SELECT line_id, (('0x' || substr(md5('42:' || CAST(line_id AS VARCHAR)), 1, 8))::UBIGINT % 100) < 70 "
    f"AS is_train FROM ({_VALID})"
)
DECODE_LABELS_SQL = f"""SELECT v.line_id, CAST(d.code AS DOUBLE) AS code, d.value AS name
FROM ({_VALID}) v JOIN (SELECT value, code FROM ({_DICTIONARY}) WHERE col_idx = {_LABEL}) d
  ON d.value = v.income"""
WRITE_CATEGORY_TOKENS_SQL = f"SELECT DISTINCT CAST(col_idx AS VARCHAR) || '_' || value AS line FROM ({_CELLS})"
ENCODE_FEATURES_SQL = f"""WITH c AS (
  SELECT line_id, CAST(col_idx AS INTEGER) AS col_idx, col_name, coalesce(value, '') AS value
  FROM ({_long_sql(_VALID, _H, range(_LABEL))})
),
d AS ({_DICTIONARY}),
p AS ({_PROFILE}),
x AS (
  SELECT c.line_id, c.col_idx,
         CASE WHEN p.is_categorical THEN CAST(d.code AS DOUBLE)
              ELSE coalesce({_sql_number('c.value')}, CAST(d.code AS DOUBLE)) END AS v
  FROM c JOIN p USING (col_idx)
  LEFT JOIN d ON d.col_idx = c.col_idx AND d.value = c.value
)
SELECT x.line_id, l.label, list(x.v ORDER BY x.col_idx) AS features
FROM x JOIN ({ENCODE_CLASS_LABEL_SQL}) l USING (line_id)
GROUP BY x.line_id, l.label"""

REFERENCE_SQL = {
    "read_delimited": READ_DELIMITED_SQL,
    "drop_header_rows": DROP_HEADER_ROWS_SQL,
    "malformed_census_lines": MALFORMED_CENSUS_LINES_SQL,
    "categorical_cells": CATEGORICAL_CELLS_SQL,
    "distinct_categories": DISTINCT_CATEGORIES_SQL,
    "column_vocabulary": COLUMN_VOCABULARY_SQL,
    "category_dictionary": CATEGORY_DICTIONARY_SQL,
    "feature_profile": FEATURE_PROFILE_SQL,
    "class_counts": CLASS_COUNTS_SQL,
    "mixed_type_columns": MIXED_TYPE_COLUMNS_SQL,
    "nonfinite_numeric_cells": NONFINITE_NUMERIC_CELLS_SQL,
    "unseen_category_tokens": UNSEEN_CATEGORY_TOKENS_SQL,
    "applicant_drift": APPLICANT_DRIFT_SQL,
    "encode_class_label": ENCODE_CLASS_LABEL_SQL,
    "encode_numeric_target": ENCODE_NUMERIC_TARGET_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "decode_labels": DECODE_LABELS_SQL,
    "write_category_tokens": WRITE_CATEGORY_TOKENS_SQL,
    "encode_features": ENCODE_FEATURES_SQL,
}

MAJORITY_BASELINE_ERROR_SQL = f"""WITH v AS (
  SELECT income,
         (('0x' || substr(md5('42:' || CAST(line_id AS VARCHAR)), 1, 8))::UBIGINT % 100) < 70 AS is_train
  FROM ({_VALID})
),
m AS (
  SELECT income FROM v WHERE is_train GROUP BY income ORDER BY count(*) DESC, income ASC LIMIT 1
)
SELECT (SELECT income FROM m) AS majority, CAST(count(*) AS BIGINT) AS test_rows,
       CAST(count(*) FILTER (WHERE income IS DISTINCT FROM (SELECT income FROM m)) AS BIGINT) AS wrong_rows,
       CASE WHEN count(*) = 0 THEN NULL ELSE
         CAST(count(*) FILTER (WHERE income IS DISTINCT FROM (SELECT income FROM m)) AS DOUBLE) / count(*) END AS error
FROM v WHERE NOT is_train"""
REFERENCE_SQL["majority_baseline_error"] = MAJORITY_BASELINE_ERROR_SQL

"""Typing, dictionaries and encoding of untyped delimited tables.

Kinds are decided per cell: a feature cell is numeric when Java's number syntax
accepts it, otherwise it is a category *token* (a null or empty cell is the
token ``''``). The label column (the last) is always categorical. A feature
column with no token is continuous; with exactly one token it is still
continuous and that token encodes as 0.0; with two or more tokens and no numbers
it is categorical. A column with numbers *and* two or more tokens is ambiguous and
must be declared categorical by the caller (then all of its cells are tokens).

Dictionaries number each column's distinct tokens ``0..k-1`` in ascending code
point order, independent of counts and partitioning. They are built from all
valid rows before any split, may be of any size and stay tables: rows are encoded by
joining them, and the trainer needs only how many categories a column has.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grovecart.functions.cells import is_number, parse_number
from grovecart.session import reliable
from grovecart.sources.text import Header, qcol


def token(c: Column) -> Column:
    """A cell as a category token: null becomes the empty token."""
    return F.coalesce(c, F.lit(""))


def long_cells(rows: DataFrame, header: Header, columns: list[int] | None = None) -> DataFrame:
    """Unpivot rows into ``line_id, col_idx, col_name, value`` (value is the raw cell)."""
    idx = range(header.width) if columns is None else columns
    structs = [
        F.struct(
            F.lit(i).alias("col_idx"),
            F.lit(header.names[i]).alias("col_name"),
            qcol(header.names[i]).alias("value"),
        )
        for i in idx
    ]
    return rows.select("line_id", F.inline(F.array(*structs)))


def categorical_cells(
    rows: DataFrame, header: Header, categorical: tuple[str, ...] | list[str] = ()
) -> DataFrame:
    """``line_id, col_idx, col_name, value`` for every token cell.

    A token is a non-numeric feature cell, any cell of a column listed in
    ``categorical``, or any label cell. Values are verbatim; null cells are ``''``.
    """
    forced = sorted({header.names.index(c) for c in categorical} | {header.width - 1})
    cells = long_cells(rows, header).withColumn("value", token(F.col("value")))
    keep = F.col("col_idx").isin(forced) | ~is_number(F.col("value"))
    return cells.where(keep)


def cell_summary(
    rows: DataFrame, header: Header, categorical: tuple[str, ...] | list[str] = (), classes: bool = True
) -> DataFrame:
    """One aggregation that types every cell: ``col_idx, col_name, kind, tok, cells, first_line_id``.

    ``kind`` is ``token`` (with ``tok`` the verbatim value, null cells as
    ``''``), ``number`` or ``nonfinite`` (NaN or an infinity). Cells of columns listed
    in ``categorical`` are always tokens, and so are label cells if they name ``classes``. The result has
    one row per distinct token plus at most two per column, so the dictionary,
    the mixed-type check and the non-finite check all read this small table
    instead of the cells.
    """
    forced = sorted({header.names.index(c) for c in categorical} | ({header.width - 1} if classes else set()))
    cells = long_cells(rows, header)
    v = parse_number(F.col("value"))
    is_tok = F.col("col_idx").isin(forced) | v.isNull()
    kind = (
        F.when(is_tok, F.lit("token"))
        .when(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), F.lit("nonfinite"))
        .otherwise(F.lit("number"))
    )
    tok = F.when(is_tok, token(F.col("value")))
    return cells.groupBy("col_idx", "col_name", kind.alias("kind"), tok.alias("tok")).agg(
        F.count("*").cast("bigint").alias("cells"), F.min("line_id").cast("bigint").alias("first_line_id")
    )


def dictionary_from_summary(summary: DataFrame) -> DataFrame:
    """``col_idx, col_name, value, code`` from a cell summary's tokens."""
    distinct = summary.where(F.col("kind") == "token").select("col_idx", "col_name", F.col("tok").alias("value"))
    return category_dictionary(distinct)


def mixed_from_summary(summary: DataFrame, header: Header) -> DataFrame:
    """Feature columns with numbers and two or more distinct tokens, from a cell summary."""
    feats = summary.where(F.col("col_idx") < F.lit(header.width - 1))
    is_token = F.col("kind") == "token"
    counts = feats.groupBy("col_idx", "col_name").agg(
        F.sum(F.when(~is_token, F.col("cells")).otherwise(0)).cast("bigint").alias("numeric_cells"),
        F.count_if(is_token).cast("bigint").alias("distinct_tokens"),
    )
    mixed = counts.where((F.col("numeric_cells") > 0) & (F.col("distinct_tokens") >= 2))
    # Only the tokens of mixed columns are gathered.
    tokens = feats.where(is_token).join(mixed.select("col_idx"), "col_idx", "left_semi")
    tokens = tokens.groupBy("col_idx").agg(F.array_sort(F.collect_list("tok")).alias("tokens"))
    return mixed.join(tokens, "col_idx").select("col_idx", "col_name", "numeric_cells", "distinct_tokens", "tokens")


def nonfinite_from_summary(summary: DataFrame, continuous: list[int]) -> DataFrame:
    """NaN or infinite cells per continuous feature column, from a cell summary."""
    bad = summary.where((F.col("kind") == "nonfinite") & F.col("col_idx").isin(continuous))
    return bad.groupBy("col_idx", "col_name").agg(
        F.sum("cells").cast("bigint").alias("bad_cells"),
        F.min("first_line_id").cast("bigint").alias("first_line_id"),
    )


def distinct_categories(cells: DataFrame) -> DataFrame:
    """Distinct ``col_idx, col_name, value`` (values compared byte for byte)."""
    return cells.select("col_idx", "col_name", "value").distinct()


def column_vocabulary(distinct: DataFrame) -> DataFrame:
    """``col_idx, col_name, vocab, size``: each column's sorted distinct tokens."""
    return distinct.groupBy("col_idx", "col_name").agg(
        F.array_sort(F.collect_list("value")).alias("vocab"),
        F.count("*").cast("int").alias("size"),
    )


def category_dictionary(distinct: DataFrame) -> DataFrame:
    """``col_idx, col_name, value, code`` with codes 0..k-1 in code-point order."""
    return numbered(distinct, "col_idx", "value")


def numbered(rows: DataFrame, key: str, value: str, kind: str = "int") -> DataFrame:
    """Add ``code`` of type ``kind``, which numbers the values of each key from 0 in ascending order.

    Rows are sorted over all tasks at once. Each task numbers its own share, and what
    the tasks before it hold of a key is added, so no key is sorted in one task.
    """
    ranged = rows.repartitionByRange(key, value).sortWithinPartitions(key, value)
    placed = ranged.withColumns({"_at": F.monotonically_increasing_id(), "_part": F.spark_partition_id()})
    placed = reliable(placed, "numbered")
    shares = placed.groupBy(key, "_part").agg(F.min("_at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = shares.select(key, "_part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("_shift"))
    code = (F.col("_at") + F.col("_shift")).cast(kind)
    return placed.join(shift, [key, "_part"]).select(*rows.columns, code.alias("code"))


def header_frame(spark: SparkSession, header: Header) -> DataFrame:
    """``col_idx, col_name`` for every header column."""
    return spark.createDataFrame(
        list(enumerate(header.names)), "col_idx int, col_name string"
    )


def feature_profile(dictionary: DataFrame, header: Header) -> DataFrame:
    """Per column: ``arity, is_label, is_categorical, max_bins``.

    ``max_bins = max(2, largest arity)`` over all columns, the label included.
    """
    spark = dictionary.sparkSession
    arity = dictionary.groupBy("col_idx").agg(F.count("*").cast("int").alias("arity"))
    label_idx = header.width - 1
    prof = (
        header_frame(spark, header)
        .join(arity, "col_idx", "left")
        .withColumn("arity", F.coalesce(F.col("arity"), F.lit(0)))
        .withColumn("is_label", F.col("col_idx") == F.lit(label_idx))
        .withColumn("is_categorical", (F.col("arity") > 1) & ~F.col("is_label"))
    )
    whole = Window.partitionBy(F.lit(0))
    return prof.withColumn(
        "max_bins", F.greatest(F.lit(2), F.max("arity").over(whole)).cast("int")
    ).select("col_idx", "col_name", "arity", "is_label", "is_categorical", "max_bins")


def class_counts(rows: DataFrame, dictionary: DataFrame, header: Header) -> DataFrame:
    """``label, code, rows``: valid rows per class (the row count is the class count)."""
    label_idx = header.width - 1
    counts = rows.groupBy(token(qcol(header.label)).alias("label")).agg(
        F.count("*").cast("bigint").alias("rows")
    )
    codes = dictionary.where(F.col("col_idx") == label_idx).select(
        F.col("value").alias("label"), "code"
    )
    return counts.join(codes, "label", "left").select("label", "code", "rows")


def column_arity_estimate(
    rows: DataFrame, header: Header, cap: int = 1000, lg_config_k: int = 14
) -> DataFrame:
    """Estimated distinct values per column (HLL sketches), with an ``over_cap`` flag.

    Cells are unpivoted and each column's values are folded into one compact
    HyperLogLog sketch, merged map-side, so no values are shuffled. With
    ``lg_config_k = 14`` the relative standard error is under 1%, well inside a
    5% bound; small counts are exact.
    """
    cells = long_cells(rows, header).withColumn("value", token(F.col("value")))
    return cells.groupBy("col_idx", "col_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("value", lg_config_k)).cast("bigint").alias("distinct_estimate")
    ).withColumn("over_cap", F.col("distinct_estimate") > F.lit(cap))


def mixed_type_columns(rows: DataFrame, header: Header, categorical: tuple[str, ...] = ()) -> DataFrame:
    """Feature columns holding numbers and two or more distinct tokens, unless declared categorical."""
    return mixed_from_summary(cell_summary(rows, header, categorical), header)


def nonfinite_numeric_cells(rows: DataFrame, header: Header, continuous: list[int]) -> DataFrame:
    """Cells parsing as NaN or infinity in continuous feature columns; the trainer rejects them."""
    return nonfinite_from_summary(cell_summary(rows, header), continuous)


def unseen_category_tokens(
    rows: DataFrame, header: Header, dictionary: DataFrame, categorical: list[int]
) -> DataFrame:
    """Cells of categorical columns whose value is not in that column's dictionary.

    Returns ``col_idx, col_name, value, rows, first_line_id``.
    """
    cells = long_cells(rows, header, categorical).withColumn("value", token(F.col("value")))
    known = dictionary.select("col_idx", "value")
    unseen = cells.join(known, ["col_idx", "value"], "left_anti")
    return unseen.groupBy("col_idx", "col_name", "value").agg(
        F.count("*").cast("bigint").alias("rows"), F.min("line_id").cast("bigint").alias("first_line_id")
    )


@dataclass
class Profile:
    """What encoding and training know of a table: its columns, their dictionary and its sizes.

    ``arity`` counts the tokens of each column that has any.
    """

    header: Header
    dictionary: DataFrame
    arity: dict[int, int]
    categorical: tuple[str, ...] = ()
    _tokens: dict[int, list[str]] = field(default_factory=dict, repr=False)

    @property
    def label_idx(self) -> int:
        return self.header.width - 1

    @property
    def max_bins(self) -> int:
        return max([2, *self.arity.values()])

    @property
    def categorical_idx(self) -> list[int]:
        return [i for i in range(self.label_idx) if self.arity.get(i, 0) > 1]

    @property
    def continuous_idx(self) -> list[int]:
        return [i for i in range(self.label_idx) if self.arity.get(i, 0) <= 1]

    def tokens(self, column: int) -> list[str]:
        """A column's tokens in code order, brought to the driver to name classes or a split's categories.

        A fitted tree holds the codes of the same classes and categories there.
        """
        if column not in self._tokens:
            found = self.dictionary.where(F.col("col_idx") == column).orderBy("code").select("value")
            self._tokens[column] = [r.value for r in found.collect()]
        return self._tokens[column]

    @cached_property
    def labels(self) -> list[str]:
        return self.tokens(self.label_idx)

    def to_json(self) -> str:
        """All but the dictionary, which is a table of its own."""
        return json.dumps({"names": self.header.names, "arity": self.arity, "categorical": self.categorical})

    @classmethod
    def from_json(cls, text: str, dictionary: DataFrame) -> "Profile":
        d = json.loads(text)
        arity = {int(k): v for k, v in d["arity"].items()}
        return cls(Header(tuple(d["names"])), dictionary, arity, tuple(d["categorical"]))


def table_profile(dictionary: DataFrame, header: Header, categorical: tuple[str, ...] = ()) -> Profile:
    """Count the tokens of each column; only these counts reach the driver."""
    counts = dictionary.groupBy("col_idx").count().collect()
    return Profile(header, dictionary, {r.col_idx: r["count"] for r in counts}, tuple(categorical))


def require_no_mixed(mixed: DataFrame) -> None:
    """Fail, naming the columns, when a mixed-type report has rows."""
    bad = mixed.collect()
    if bad:
        names = ", ".join(f"{r.col_name} ({r.distinct_tokens} tokens)" for r in bad)
        raise ValueError(f"columns mix numbers and categories; declare them categorical: {names}")


def require_no_mixed_columns(rows: DataFrame, header: Header, categorical: tuple[str, ...]) -> None:
    """Fail when a feature column mixes numbers with two or more tokens, unless declared."""
    require_no_mixed(mixed_type_columns(rows, header, categorical))


def require_no_nonfinite(nonfinite: DataFrame) -> None:
    """Fail, naming the column, when a non-finite report has rows."""
    bad = nonfinite.limit(5).collect()
    if bad:
        names = ", ".join(f"{r.col_name} (first at line {r.first_line_id})" for r in bad)
        raise ValueError(f"non-finite numbers in continuous columns: {names}")


def encode_class_label(rows: DataFrame, dictionary: DataFrame, header: Header) -> DataFrame:
    """``line_id, label``: the class name replaced by its dictionary code (a double)."""
    label_idx = header.width - 1
    codes = dictionary.where(F.col("col_idx") == label_idx).select(F.col("value").alias("_v"), "code")
    raw = qcol(header.label)
    checked = F.when(raw.isNull(), F.raise_error(F.lit("a null class label is not a class"))).otherwise(raw)
    return (
        rows.select("line_id", checked.alias("_v"))
        .join(codes, "_v", "left")
        .select("line_id", F.col("code").cast("double").alias("label"))
    )


def encode_numeric_target(rows: DataFrame, header: Header) -> DataFrame:
    """``line_id, target``: the label's number when numeric, else its non-numeric code."""
    raw = token(qcol(header.label))
    tokens = rows.select(raw.alias("value")).where(~is_number(F.col("value"))).distinct()
    codes = numbered(tokens.withColumn("_all", F.lit(0)), "_all", "value").drop("_all")
    return (
        rows.select("line_id", raw.alias("value"))
        .join(codes, "value", "left")
        .select(
            "line_id",
            F.coalesce(parse_number(F.col("value")), F.col("code").cast("double")).alias("target"),
        )
    )


def decode_labels(encoded: DataFrame, labels: list[str], code_col: str = "label") -> DataFrame:
    """``line_id, code, name``: class codes mapped back to class names.

    With an empty label dictionary the code is kept as decimal text (``'1.0'``).
    A code outside the dictionary is an error.
    """
    code = F.col(code_col)
    if not labels:
        name = code.cast("string")
    else:
        names = F.array(*[F.lit(x) for x in labels])
        idx = code.cast("int")
        name = F.when(
            (idx >= 0) & (idx < F.lit(len(labels))) & (idx.cast("double") == code),
            F.element_at(names, idx + 1),
        ).otherwise(F.raise_error(F.concat(F.lit("class code without a name: "), code.cast("string"))))
    return encoded.select("line_id", code.alias("code"), name.alias("name"))

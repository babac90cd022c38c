"""Scans of exported text lines into typed rows.

Every scan takes a DataFrame of lines as exported files deliver them (a ``line``
string column plus identifiers such as ``line_id``, ``source_file`` and
``line_no``) and returns rows, so that the same code serves Parquet tables of
lines, ``spark.read.text`` output and streaming micro-batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grovecart.functions.cells import csv_raw_fields, parse_number, strip_trailing_cr, unquote
from grovecart.session import reliable


def qcol(name: str) -> Column:
    """A column reference that works for any header text (dots, spaces, quotes)."""
    return F.col("`" + name.replace("`", "``") + "`")


# ---------------------------------------------------------------- baskets


def basket_items(line: Column, sep: str = " ") -> Column:
    """The item set of one basket line.

    The line is split at every occurrence of ``sep`` (a literal string), empty
    pieces are dropped and repeats removed; items are sorted by code point. No
    trimming or case folding: a tab stays part of its item.
    """
    pieces = F.split(line, _literal_regex(sep))
    return F.array_sort(F.array_distinct(F.filter(pieces, lambda x: x != F.lit(""))))


def _literal_regex(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def read_baskets(lines: DataFrame, sep: str = " ", id_col: str = "line_id") -> DataFrame:
    """One basket per non-null line: ``line_id, items array<string>``.

    Null lines are not baskets. An empty or all-separator line is an empty basket,
    which still counts toward the number of baskets when mining.
    """
    return lines.where(F.col("line").isNotNull()).select(
        F.col(id_col).alias("line_id"), basket_items(F.col("line"), sep).alias("items")
    )


# ---------------------------------------------------------------- delimited files


@dataclass(frozen=True)
class Header:
    """Column names of a headered delimited table, in file order."""

    names: tuple[str, ...]

    @property
    def width(self) -> int:
        return len(self.names)

    @property
    def label(self) -> str:
        return self.names[-1]


def read_header(lines: DataFrame, first_line_no: int = 1) -> Header:
    """The header shared by all files of the table: the first line of each file.

    ``line_no`` numbers lines within their file, so the headers are the lines with
    ``line_no == first_line_no`` (a pushed-down filter, not a second full scan).
    Only the distinct header texts reach the driver; files that disagree on their
    header are an error.
    """
    texts = (
        lines.where(F.col("line_no") == F.lit(first_line_no))
        .select(strip_trailing_cr(F.col("line")).alias("h"))
        .distinct()
        .limit(2)
        .collect()
    )
    if not texts:
        raise ValueError("the table has no header line")
    if len(texts) > 1:
        raise ValueError(f"files disagree on their header: {texts[0].h!r} vs {texts[1].h!r}")
    names = tuple(split_header_text(texts[0].h))
    if len(set(names)) != len(names):
        raise ValueError(f"header names repeat: {names}")
    return Header(names)


def split_header_text(text: str) -> list[str]:
    """Split one header line into names, with the same quoting rule as data cells."""
    out, cur, i, quoted = [], [], 0, False
    while i < len(text):
        ch = text[i]
        if quoted:
            if ch == '"' and i + 1 < len(text) and text[i + 1] == '"':
                cur.append('"')
                i += 1
            elif ch == '"':
                quoted = False
            else:
                cur.append(ch)
        elif ch == '"' and all(c == " " for c in cur):
            quoted = True
        elif ch == ",":
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    out.append("".join(cur))
    return out


def scan_fields(lines: DataFrame, first_line_no: int | None = 1) -> DataFrame:
    """Split the non-empty body lines into CSV fields.

    Lines numbered ``first_line_no`` (the file headers) are skipped; pass ``None``
    for lines that carry no file header, such as a stream of appended lines. One
    trailing carriage return is removed first. Returns the input columns with
    ``text`` (the line without the carriage return), ``fields`` (raw, still
    quoted) and ``field_count``.
    """
    body = lines
    if first_line_no is not None:
        body = body.where(F.col("line_no") != F.lit(first_line_no))
    return (
        body.withColumn("text", strip_trailing_cr(F.col("line")))
        .where(F.col("text") != F.lit(""))
        .withColumn("fields", csv_raw_fields(F.col("text")))
        .withColumn("field_count", F.size("fields").cast("int"))
    )


def fields_to_columns(scanned: DataFrame, header: Header) -> DataFrame:
    """``line_id, field_count`` plus one unquoted string column per header name.

    Only the header's columns are unquoted, each by plain expressions that
    compile into the scan's generated code.
    """
    return scanned.select(
        "line_id",
        "field_count",
        *[unquote(F.get(F.col("fields"), i)).alias(name) for i, name in enumerate(header.names)],
    )


def read_delimited(
    lines: DataFrame, header: Header | None = None, first_line_no: int | None = 1
) -> tuple[DataFrame, Header]:
    """Scan headered comma-separated lines into named string columns.

    The first line of each file is the header and is not returned; header copies
    further down stay as ordinary rows (see :func:`drop_header_rows`). Empty lines
    are skipped and the rest are split by :func:`csv_fields` without trimming.
    Returns ``line_id, field_count`` and one string column per header name
    (missing fields null, extra fields dropped), together with the header.
    """
    if header is None:
        header = read_header(lines, first_line_no or 1)
    return fields_to_columns(scan_fields(lines, first_line_no), header), header


def is_header_copy(header: Header) -> Column:
    """True for rows whose cells equal the header names exactly."""
    cond = F.col("field_count") == F.lit(header.width)
    for name in header.names:
        cond = cond & qcol(name).eqNullSafe(F.lit(name))
    return cond


def is_header_fields(header: Header) -> Column:
    """True for scanned lines whose fields spell the header.

    The raw fields are compared with the header names as one array; only a line
    that contains a quote is unquoted first. Keeping this to a single comparison
    keeps the scan's generated code small.
    """
    names = F.array(*[F.lit(n) for n in header.names])
    same_raw = F.col("fields") == names
    same_unquoted = F.col("text").contains('"') & (F.transform(F.col("fields"), unquote) == names)
    return (F.col("field_count") == F.lit(header.width)) & F.coalesce(same_raw | same_unquoted, F.lit(False))


def parse_valid_rows(lines: DataFrame, header: Header, first_line_no: int | None = 1) -> DataFrame:
    """Rows of the header's width, header copies dropped: ``line_id, field_count`` and the columns.

    Equal to ``valid_rows(drop_header_rows(read_delimited(...)))``, with the
    filters applied to the raw fields so each cell is unquoted once.
    """
    scanned = scan_fields(lines, first_line_no)
    kept = scanned.where((F.col("field_count") == F.lit(header.width)) & ~is_header_fields(header))
    return fields_to_columns(kept, header)


def drop_header_rows(rows: DataFrame, header: Header) -> DataFrame:
    """Remove every copy of the header line, not just the first."""
    return rows.where(~is_header_copy(header))


def valid_rows(rows: DataFrame, header: Header) -> DataFrame:
    """Rows with exactly the header's number of fields."""
    return rows.where(F.col("field_count") == F.lit(header.width))


def malformed_lines(lines: DataFrame, header: Header, first_line_no: int | None = 1) -> DataFrame:
    """Lines whose field count differs from the header's, for quarantine.

    Returns ``line_id, source_file, line_no, field_count, line`` with the raw text
    (trailing carriage return removed). Empty lines are skipped by the scan and
    header copies have the header's width, so neither is listed.
    """
    scanned = scan_fields(lines, first_line_no)
    return scanned.where(F.col("field_count") != F.lit(header.width)).select(
        "line_id", "source_file", "line_no", "field_count", F.col("text").alias("line")
    )


# ---------------------------------------------------------------- LibSVM points


def read_libsvm(lines: DataFrame) -> DataFrame:
    """Scan ``label index:value ...`` lines (indexes from 1) into sparse points.

    Empty, all-white-space and ``#`` comment lines are skipped; every other line is
    one point. Returns ``line_id, label, indices (0-based), values, num_features``
    where ``num_features`` is the largest index in the whole table.
    """
    trimmed = F.trim(F.col("line"), F.lit(" \t\r\n\f\u000b"))
    tokens = (
        lines.select("line_id", trimmed.alias("text"))
        .where((F.col("text") != F.lit("")) & ~F.col("text").startswith("#"))
        .select("line_id", F.split(F.col("text"), r"\s+").alias("tok"))
    )
    pairs = F.slice(F.col("tok"), 2, F.size(F.col("tok")))
    points = tokens.select(
        "line_id",
        F.get(F.col("tok"), 0).try_cast("double").alias("label"),
        F.transform(pairs, lambda p: F.substring_index(p, ":", 1).try_cast("int") - 1).alias(
            "indices"
        ),
        F.transform(pairs, lambda p: F.substring_index(p, ":", -1).try_cast("double")).alias(
            "values"
        ),
    )
    # The width needs one pass over all points, so they are parsed once and stored.
    points = reliable(points, "libsvm-points")
    width = points.agg(F.max(F.array_max("indices")).alias("m")).first().m
    num_features = 0 if width is None else int(width) + 1
    return points.withColumn("num_features", F.lit(num_features))


def sparse_libsvm_line(label: Column, indices: Column, values: Column) -> Column:
    """One LibSVM line from 0-based indices and their values, in index order."""
    pairs = F.array_sort(F.arrays_zip(indices.alias("i"), values.alias("v")))
    entries = F.transform(pairs, lambda p: F.concat((p["i"] + 1).cast("string"), F.lit(":"), p["v"].cast("string")))
    return F.array_join(F.concat(F.array(label.cast("string")), entries), " ")


def libsvm_line(label: Column, features: Column) -> Column:
    """One LibSVM line: the label, then ``index:value`` for non-zero entries (from 1)."""
    entries = F.filter(
        F.transform(
            features,
            lambda v, i: F.when(
                v != F.lit(0.0), F.concat((i + 1).cast("string"), F.lit(":"), v.cast("string"))
            ),
        ),
        lambda e: e.isNotNull(),
    )
    return F.array_join(F.concat(F.array(label.cast("string")), entries), " ")


# ---------------------------------------------------------------- numeric CSV points


def scan_numeric_points(lines: DataFrame, n_fields: int = 15, label_index: int = -1) -> DataFrame:
    """Parse headerless all-numeric CSV lines; keep both good and bad lines.

    Returns ``line_id, label, features, bad_field`` where ``bad_field`` is the
    first field index that is missing, empty, unparsable or non-finite (null for a
    good line). Empty lines are skipped.
    """
    label_pos = label_index % n_fields
    text = strip_trailing_cr(F.col("line"))
    parsed = lines.select("line_id", text.alias("text")).where(F.col("text") != F.lit(""))
    parsed = parsed.select("line_id", F.split(F.col("text"), ",").alias("f"))
    nums = F.transform(F.col("f"), lambda x: parse_number(x))
    finite = F.transform(
        F.col("nums"),
        lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))),
    )
    first_bad = F.array_position(F.col("ok"), F.lit(False)) - 1
    bad = (
        F.when(first_bad >= 0, first_bad)
        .when(F.size("f") != F.lit(n_fields), F.least(F.size("f"), F.lit(n_fields)))
        .cast("int")
    )
    feats = [F.get(F.col("nums"), i) for i in range(n_fields) if i != label_pos]
    return (
        parsed.select("line_id", "f", nums.alias("nums"))
        .select("line_id", "f", "nums", finite.alias("ok"))
        .select(
            "line_id",
            F.get(F.col("nums"), label_pos).alias("label"),
            F.array(*feats).alias("features"),
            bad.alias("bad_field"),
        )
    )


def read_numeric_points(lines: DataFrame, n_fields: int = 15, label_index: int = -1) -> DataFrame:
    """Dense points ``line_id, label, features`` from the good numeric lines."""
    scanned = scan_numeric_points(lines, n_fields, label_index)
    return scanned.where(F.col("bad_field").isNull()).drop("bad_field")


def rejected_numeric_lines(
    lines: DataFrame, n_fields: int = 15, label_index: int = -1
) -> DataFrame:
    """Set-aside numeric lines with the first bad column index: ``line_id, bad_field``."""
    scanned = scan_numeric_points(lines, n_fields, label_index)
    return scanned.where(F.col("bad_field").isNotNull()).select("line_id", "bad_field")

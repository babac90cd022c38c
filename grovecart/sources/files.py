"""Scans of exported text files by path, for data that arrives as files, not tables.

``spark.read.text`` gives one row per line; each line gets ``source_file`` (the
file it came from) and a ``line_id`` that is unique and increases through each
file. Lines keep the order of their file within each split, so the first line of
a file is the one with its smallest id; it is found by an aggregation per file,
not by ordering a whole file in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecart.session import bounded_broadcast
from grovecart.sources.text import (
    Header,
    fields_to_columns,
    read_baskets,
    scan_fields,
    scan_numeric_points,
    split_header_text,
    strip_trailing_cr,
)


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_id, source_file, line`` for every line of the text files under ``path``."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.input_file_name().alias("source_file"),
        F.col("value").alias("line"),
    )


def read_basket_files(spark: SparkSession, path: str, sep: str = " ") -> DataFrame:
    """Baskets ``line_id, items`` from basket text files, one basket per line."""
    return read_baskets(text_lines(spark, path), sep)


def _with_first_flags(lines: DataFrame, max_files: int = 2_000_000) -> DataFrame:
    firsts = lines.groupBy("source_file").agg(F.min("line_id").alias("_first"))
    return lines.join(bounded_broadcast(firsts, max_files), "source_file").withColumn(
        "is_first", F.col("line_id") == F.col("_first")
    )


def read_delimited_files(spark: SparkSession, path: str) -> tuple[DataFrame, Header]:
    """Scan headered comma-separated files into named string columns.

    The first line of every file is its header; all files must share it. Returns
    ``line_id, field_count`` and one column per header name (header copies
    further down stay as rows), together with the header.
    """
    flagged = _with_first_flags(text_lines(spark, path))
    texts = (
        flagged.where(F.col("is_first"))
        .select(strip_trailing_cr(F.col("line")).alias("h"))
        .distinct()
        .limit(2)
        .collect()
    )
    if not texts:
        raise ValueError(f"no lines under {path}")
    if len(texts) > 1:
        raise ValueError(f"files disagree on their header: {texts[0].h!r} vs {texts[1].h!r}")
    header = Header(tuple(split_header_text(texts[0].h)))
    body = scan_fields(flagged.where(~F.col("is_first")), first_line_no=None)
    return fields_to_columns(body, header), header


def read_numeric_point_files(
    spark: SparkSession, path: str, n_fields: int = 15, label_index: int = -1
) -> DataFrame:
    """Dense points ``line_id, label, features`` from headerless numeric CSV files.

    Lines with a missing, unparsable or non-finite field are left out; see
    :func:`grovecart.sources.text.rejected_numeric_lines` for the set-aside lines.
    """
    scanned = scan_numeric_points(text_lines(spark, path), n_fields, label_index)
    return scanned.where(F.col("bad_field").isNull()).drop("bad_field")

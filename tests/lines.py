"""Build small tables of text lines inside tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def line_table(spark: SparkSession, text: str, source: str = "f.csv", start_id: int = 1) -> DataFrame:
    """``line_id, source_file, line_no, line`` for the lines of ``text``."""
    rows = [
        (start_id + i, source, i + 1, line) for i, line in enumerate(text.split("\n"))
    ]
    return spark.createDataFrame(rows, "line_id bigint, source_file string, line_no int, line string")


def plain_lines(spark: SparkSession, lines: list) -> DataFrame:
    """``line_id, line`` with ids from 1."""
    return spark.createDataFrame(
        [(i + 1, x) for i, x in enumerate(lines)], "line_id bigint, line string"
    )

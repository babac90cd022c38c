"""Quoted fields of delimited lines, with answers written by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from grovecart.functions.cells import csv_fields
from grovecart.plans import census
from grovecart.sources import text as src
from tests.lines import line_table


@pytest.mark.parametrize(
    ("line", "fields"),
    [
        ('1, "a, b",c', ["1", " a, b", "c"]),
        ('1,"a, b",c', ["1", "a, b", "c"]),
        ('1,   "say ""so"", then" x,c', ["1", '   say "so", then x', "c"]),
        ('1, a "b, c" d,e', ["1", ' a "b', ' c" d', "e"]),
        ('1, "a, b', ["1", ' "a', " b"]),
        (' "",', [" ", ""]),
    ],
)
def test_a_quote_may_follow_spaces(spark, line, fields):
    row = spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line")).alias("f")).first()
    assert row.f == fields


def test_header_names_follow_the_same_rule():
    assert src.split_header_text('age, "job, title",pay') == ["age", " job, title", "pay"]


def test_rows_with_spaced_quotes_are_valid(spark):
    lines = line_table(spark, 'age, job\n39, "clerk, senior"\n40, clerk, senior\nage, job\n\n41, cook')
    rows, header = src.read_delimited(lines)
    kept = src.valid_rows(src.drop_header_rows(rows, header), header)
    assert [(r["age"], r[" job"]) for r in kept.orderBy("line_id").collect()] == [("39", " clerk, senior"), ("41", " cook")]
    assert [r.line_id for r in src.malformed_lines(lines, header).collect()] == [3]
    assert src.parse_valid_rows(lines, header).count() == 2


def test_only_cut_and_overlong_census_lines_are_malformed(spark, sf001):
    assert census.malformed_census_lines(spark, sf001).count() == 7

"""Scanning, typing, dictionaries and encoding of small headered tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from grovecart.functions.cells import csv_fields, is_number, six_places
from grovecart.functions.split import is_train_row
from grovecart.operators import encoding as enc
from grovecart.operators.table_tree import encode_rows, profile_rows
from grovecart.sources import text as src
from tests.lines import line_table

# Made-up dirty table for the test: a "?" cell, a header copy, an empty cell,
# a leading space and a column mixing numbers with words.
DIRTY = """hours,team,site,grade,y
40,red_a,hq,1,0
?,blue,hq,low,1
hours,team,site,grade,y
35,,hq,high,1
20, blue,hq,2,0"""


def _valid(spark, text):
    lines = line_table(spark, text)
    header = src.read_header(lines)
    rows, _ = src.read_delimited(lines, header)
    return src.valid_rows(src.drop_header_rows(rows, header), header), header


def test_csv_fields(spark):
    df = spark.createDataFrame(
        [(",a,",), ('x,"b,c",y',), ('"q""uote",z',), ("",), (' " spaced",1',), ('"open,2',)], "line string"
    )
    got = [r.f for r in df.select(csv_fields(F.col("line")).alias("f")).collect()]
    assert got == [
        ["", "a", ""],
        ["x", "b,c", "y"],
        ['q"uote', "z"],
        [""],
        ["  spaced", "1"],
        ['"open', "2"],
    ]


def test_java_number_syntax(spark):
    cells = [" 39 ", "1d", "NaN", "-Infinity", "nan", "inf", "", "0x1p3", "\t5\r", "abc", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.n for r in df.select(is_number(F.col("c")).alias("n")).collect()]
    assert got == [True, True, True, True, False, False, False, True, True, False, False]


def test_every_header_copy_is_dropped(spark):
    valid, header = _valid(spark, DIRTY)
    assert header.names == ("hours", "team", "site", "grade", "y")
    assert valid.count() == 4


def test_dirty_table_kinds_and_mixed_column(spark):
    valid, header = _valid(spark, DIRTY)
    mixed = enc.mixed_type_columns(valid, header).collect()
    assert [(r.col_name, r.tokens) for r in mixed] == [("grade", ["high", "low"])]
    with pytest.raises(ValueError, match="grade"):
        profile_rows(valid, header)


def test_dirty_table_encoding_with_declared_column(spark):
    valid, header = _valid(spark, DIRTY)
    dictionary, profile = profile_rows(valid, header, ("grade",))
    vocab = {r.col_name: [] for r in dictionary.collect()}
    for r in dictionary.orderBy("col_idx", "code").collect():
        vocab[r.col_name].append(r.value)
    assert vocab == {
        "hours": ["?"],
        "team": ["", " blue", "blue", "red_a"],
        "site": ["hq"],
        "grade": ["1", "2", "high", "low"],
        "y": ["0", "1"],
    }
    assert profile.max_bins == 4
    assert profile.categorical_idx == [1, 3]
    rows = {r.line_id: r.features for r in encode_rows(valid, profile).collect()}
    assert sorted(rows.values()) == sorted(
        [[40.0, 3.0, 0.0, 0.0], [0.0, 2.0, 0.0, 3.0], [35.0, 0.0, 0.0, 2.0], [20.0, 1.0, 0.0, 1.0]]
    )


def test_feature_profile_rows(spark):
    valid, header = _valid(spark, DIRTY)
    dictionary, _ = profile_rows(valid, header, ("grade",))
    prof = {r.col_name: (r.arity, r.is_categorical, r.max_bins) for r in enc.feature_profile(dictionary, header).collect()}
    assert prof == {
        "hours": (1, False, 4), "team": (4, True, 4), "site": (1, False, 4),
        "grade": (4, True, 4), "y": (2, False, 4),
    }


def test_nonfinite_cells_are_reported(spark):
    valid, header = _valid(spark, "a,b,y\n1,x,p\nNaN,y,q\nInfinity,x,p")
    bad = enc.nonfinite_numeric_cells(valid, header, [0]).collect()
    assert [(r.col_name, r.bad_cells, r.first_line_id) for r in bad] == [("a", 2, 3)]


def test_split_ignores_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "line_id")
    a = {r.line_id for r in df.where(is_train_row(F.col("line_id"))).collect()}
    b = {r.line_id for r in df.repartition(13).where(is_train_row(F.col("line_id"))).collect()}
    assert a == b
    assert 0.65 < len(a) / 5000 < 0.75


def test_split_hash_rule(spark):
    import hashlib

    ids = [1, 42, 1000000000001, 987654321]
    df = spark.createDataFrame([(i,) for i in ids], "line_id bigint")
    got = {r.line_id: r.t for r in df.select("line_id", is_train_row(F.col("line_id")).alias("t")).collect()}
    want = {i: int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100 < 70 for i in ids}
    assert got == want


def test_six_places_half_even(spark):
    df = spark.createDataFrame([(1 / 128,), (1.0,), (0.5,), (2 / 3,)], "p double")
    assert [r.s for r in df.select(six_places(F.col("p")).alias("s")).collect()] == [
        "0.007812", "1.000000", "0.500000", "0.666667",
    ]


def test_decode_labels_round_trip(spark):
    valid, header = _valid(spark, DIRTY)
    dictionary, profile = profile_rows(valid, header, ("grade",))
    coded = enc.encode_class_label(valid, dictionary, header)
    names = {r.line_id: r.name for r in enc.decode_labels(coded, profile.labels).collect()}
    raw = {r.line_id: r.y for r in valid.collect()}
    assert names == raw


def test_decode_without_dictionary_keeps_number(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 0.0)], "line_id bigint, label double")
    assert [r.name for r in enc.decode_labels(df, []).orderBy("line_id").collect()] == ["1.0", "0.0"]


def test_malformed_lines(spark):
    text = "a,b,y\n1,2,p\n1,2\n\n1,\"x,y\",q\n1,2,3,4"
    lines = line_table(spark, text)
    header = src.read_header(lines)
    bad = src.malformed_lines(lines, header).orderBy("line_id").collect()
    assert [(r.line_no, r.field_count, r.line) for r in bad] == [(3, 2, "1,2"), (6, 4, "1,2,3,4")]


def test_split_operator_by_key_and_random(spark):
    from grovecart.operators.split import train_test_split

    df = spark.range(0, 2000).withColumnRenamed("id", "line_id")
    train, test = train_test_split(df, key="line_id")
    a, b = {r.line_id for r in train.collect()}, {r.line_id for r in test.collect()}
    assert not a & b and len(a) + len(b) == 2000
    r_train, r_test = train_test_split(df, seed=7)
    assert r_train.count() + r_test.count() == 2000

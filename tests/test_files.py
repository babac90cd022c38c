"""Path-based scans of text files agree with the scans of line tables."""

from __future__ import annotations

import os

from grovecart.sources import files
from grovecart.sources import text as src
from tests.lines import line_table


def _write(path: str, text: str) -> None:
    with open(path, "w", newline="") as fh:
        fh.write(text)


def test_basket_files(spark, scratch):
    folder = os.path.join(scratch, "baskets")
    os.makedirs(folder)
    _write(os.path.join(folder, "a.txt"), "x y x\n\nz  y\n")
    items = sorted(tuple(r["items"]) for r in files.read_basket_files(spark, folder).collect())
    assert items == [(), ("x", "y"), ("y", "z")]


def test_delimited_files_drop_each_file_header(spark, scratch):
    # Made-up files for the test: a header copy, a quoted cell and a carriage return.
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    _write(os.path.join(folder, "one.csv"), 'a,b,y\n1,"p,q",x\r\na,b,y\n2,r,z\n')
    _write(os.path.join(folder, "two.csv"), "a,b,y\n3,s,x\n4,t\n")
    rows, header = files.read_delimited_files(spark, folder)
    assert header.names == ("a", "b", "y")
    got = sorted((r.field_count, r.a, r.b, r.y) for r in rows.collect())
    assert got == sorted([(3, "1", "p,q", "x"), (3, "a", "b", "y"), (3, "2", "r", "z"), (3, "3", "s", "x"), (2, "4", "t", None)])
    clean = src.valid_rows(src.drop_header_rows(rows, header), header)
    assert clean.count() == 3


def test_numeric_files_match_the_table_scan(spark, scratch):
    folder = os.path.join(scratch, "num")
    os.makedirs(folder)
    good = ",".join(["1.5"] * 14 + ["1"])
    _write(os.path.join(folder, "p.csv"), f"{good}\n\n{good.replace('1.5', 'NaN', 1)}\n")
    pts = files.read_numeric_point_files(spark, folder).collect()
    assert [(p.label, p.features[0]) for p in pts] == [(1.0, 1.5)]
    table_pts = src.read_numeric_points(line_table(spark, f"{good}\n\n{good.replace('1.5', 'NaN', 1)}"))
    assert table_pts.count() == 1

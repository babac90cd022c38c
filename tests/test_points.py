"""LibSVM, numeric CSV and embedding points: scans, round trips and set-aside lines."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from grovecart.sources import text as src
from tests.lines import plain_lines


def test_libsvm_scan(spark):
    # Made-up lines for the test, with blank, comment and signed-label lines.
    lines = plain_lines(spark, ["0 1:1.5 3:2", "", "# a comment", "+1 2:4  ", "-1 1:0.5"])
    pts = {r.line_id: r for r in src.read_libsvm(lines).collect()}
    assert sorted(pts) == [1, 4, 5]
    assert (pts[1].label, pts[1].indices, pts[1].values, pts[1].num_features) == (0.0, [0, 2], [1.5, 2.0], 3)
    assert (pts[4].label, pts[4].indices, pts[4].values) == (1.0, [1], [4.0])
    assert pts[5].label == -1.0
    text = src.read_libsvm(lines).select("line_id", src.sparse_libsvm_line(F.col("label"), F.col("indices"), F.col("values")).alias("t"))
    assert {r.line_id: r.t for r in text.collect()} == {1: "0.0 1:1.5 3:2.0", 4: "1.0 2:4.0", 5: "-1.0 1:0.5"}


def test_numeric_points_set_aside_bad_fields(spark):
    # Made-up lines for the test: NaN, empty and short lines are deliberately broken.
    good = ",".join(["1"] * 14 + ["0"])
    lines = plain_lines(
        spark,
        [good, "", ",".join(["1"] * 13 + ["NaN", "1"]), ",".join(["1", ""] + ["1"] * 13), " 2 ," + good[2:], "1,2"],
    )
    kept = {r.line_id: (r.label, r.features) for r in src.read_numeric_points(lines).collect()}
    assert sorted(kept) == [1, 5]
    assert kept[5][1][0] == 2.0
    bad = {r.line_id: r.bad_field for r in src.rejected_numeric_lines(lines).collect()}
    assert bad == {3: 13, 4: 1, 6: 2}


def write_lines(spark, folder, name, lines):
    plain_lines(spark, lines).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")

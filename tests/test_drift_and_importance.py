"""Distances between two tables of rows, and the columns that a tree relies on."""

from __future__ import annotations

import hashlib

import pytest

from grovecart.operators.drift import column_drift
from grovecart.plans import census, census_models
from grovecart.sources.text import Header
from tests.lines import line_table

HEADER = Header(("age", "job"))


def people(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "line_id bigint, age string, job string")


def distances(earlier, later):
    return {r.col_name: (r.earlier_cells, r.later_cells, r.distance) for r in column_drift(earlier, later, HEADER, [1]).collect()}


def test_distances_of_known_columns(spark):
    earlier = people(spark, [("1", "cook"), (" 2 ", "cook"), ("3", None), ("4", ""), ("NaN", "clerk"), ("?", "clerk")])
    later = people(spark, [("3", "cook"), ("4", " cook"), ("5", "cook"), ("-Infinity", "cook"), (None, "guard")])
    found = distances(earlier, later)
    # Up to 2 lie half of the earlier ages and none of the later ones.
    assert found["age"] == (4, 3, pytest.approx(0.5))
    # Shares: cook 2/6 and 3/5, ' cook' 0 and 1/5, '' 2/6 and 0, clerk 2/6 and 0, guard 0 and 1/5.
    assert found["job"] == (6, 5, pytest.approx(2 / 3))
    assert distances(later, earlier)["job"][2] == pytest.approx(2 / 3)
    assert distances(earlier.union(earlier), later)["age"][2] == pytest.approx(0.5)


def test_equal_and_empty_sides(spark):
    some = people(spark, [(str(k % 7), "ab"[k % 2]) for k in range(40)])
    assert distances(some, some.union(some)) == {"age": (40, 80, 0.0), "job": (40, 80, 0.0)}
    assert distances(some, some.limit(0)) == {"age": (40, 0, None), "job": (40, 0, None)}
    assert distances(some.limit(0), some.limit(0)) == {"age": (0, 0, None), "job": (0, 0, None)}


def test_importance_equals_scoring_each_moved_column(spark, scratch):
    data = [(20 + k * 7 % 50, ("clerk", "cook", "guard")[k % 3], k * 13 % 5) for k in range(300)]
    lines = [f"{a},{j},{n},{'high' if j == 'cook' or a > 40 else 'low'}" for a, j, n in data]
    line_table(spark, "\n".join(["age,job,noise,pay", *lines])).write.parquet(f"{scratch}/census_text.parquet")
    found = {r.col_name: r for r in census_models.census_column_importance(spark, scratch).collect()}

    run = census.census_fit(spark, scratch)
    test = sorted(run.test.collect(), key=lambda r: hashlib.md5(f"42:{r.line_id}".encode()).hexdigest())

    def wrong(rows):
        return run.model.score(spark.createDataFrame(rows, run.test.schema)).where("prediction <> label").count()

    plain = wrong(test)
    for name in ("age", "job", "noise"):
        moved = wrong([{**r.asDict(), name: after[name]} for r, after in zip(test, test[1:] + test[:1])])
        row = found[name]
        assert (row.test_rows, row.wrong_rows, row.moved_wrong_rows) == (len(test), plain, moved)
        assert row.importance == pytest.approx((moved - plain) / len(test))
    assert found["job"].importance > 0

"""Whole tree runs on small made-up tables whose rule is known, so that every returned number is."""

from __future__ import annotations
from grovecart.functions.split import is_train_row
from grovecart.plans import census
from tests.lines import line_table


def train_flags(spark, ids):
    frame = spark.createDataFrame([(i,) for i in ids], "i bigint")
    flags = dict(map(tuple, frame.select("i", is_train_row(frame["i"])).collect()))
    return [flags[i] for i in ids]


def majority_error(labels, flags):
    """Error on test rows of always naming the most frequent training class, of equal ones the lowest."""
    train = [x for x, t in zip(labels, flags) if t]
    best = min(set(train), key=lambda x: (-train.count(x), x))
    test = [x for x, t in zip(labels, flags) if not t]
    return sum(x != best for x in test) / len(test)


def test_census_lines_to_a_report_and_its_tables(spark, scratch):
    body = [f"{['clerk', 'cook', 'guard'][k % 3]},{'high' if k % 3 == 1 else 'low'}" for k in range(120)]
    lines = ["job,pay", *body, "cook,high,more", "job,pay", ""]
    line_table(spark, "\n".join(lines)).write.parquet(f"{scratch}/census_text.parquet")
    report = census.census_tree_run(spark, scratch, f"{scratch}/out").collect()
    flags = train_flags(spark, range(2, 122))
    expected = sorted((k + 2, x.split(",")[1]) for k, (x, train) in enumerate(zip(body, flags)) if not train)
    assert sorted((r.line_id, r.actual) for r in report) == expected
    assert all(r.predicted == r.actual and r.probability == "1.000000" for r in report)
    read = spark.read
    assert [(r.line_id, r.line) for r in read.parquet(f"{scratch}/out/quarantine").collect()] == [(122, "cook,high,more")]
    assert sorted(r.value for r in read.text(f"{scratch}/out/tokens").collect()) == ["0_clerk", "0_cook", "0_guard", "1_high", "1_low"]
    assert tuple(read.parquet(f"{scratch}/out/holdout_error").first()) == (len(expected), 0, 0.0)
    assert sum(r.rows_covered for r in read.parquet(f"{scratch}/out/tree_rules").collect()) == sum(flags)

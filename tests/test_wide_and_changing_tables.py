"""Columns with very many categories, tables replaced in a running session, and NaN cells."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from grovecart.plans import baskets, census

HEADER = "age,job,income"


def write_census(spark, folder, rows, name="census_text", header=HEADER):
    lines = [(k, "f", k + 1, line) for k, line in enumerate([header, *rows])]
    frame = spark.createDataFrame(lines, "line_id bigint, source_file string, line_no int, line string")
    frame.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_more_than_ten_thousand_categories(spark, scratch):
    count = 10_500
    write_census(spark, scratch, [f"{k % 90},job{k:05d},{'yn'[k % 2]}" for k in range(count)])
    codes = census.category_dictionary(spark, scratch).where("col_name = 'job'")
    assert codes.where(F.col("value") != F.format_string("job%05d", "code")).count() == 0 and codes.count() == count
    for job in ("categorical_cells", "distinct_categories", "encode_class_label", "encode_numeric_target", "train_test_split", "decode_labels"):
        assert getattr(census, job)(spark, scratch).count() >= count, job
    assert {r.col_name: r.arity for r in census.feature_profile(spark, scratch).collect()} == {"age": 0, "job": count, "income": 2}
    assert sorted(r.rows for r in census.class_counts(spark, scratch).collect()) == [count // 2] * 2
    flagged = census.column_arity_estimate(spark, scratch).where("over_cap").collect()
    assert [r.col_name for r in flagged] == ["job"]
    features = census.encode_features(spark, scratch).join(census.read_delimited(spark, scratch), "line_id")
    right = F.array(F.col("age").cast("double"), F.substring("job", 4, 5).cast("double"))
    assert features.where(F.col("features") == right).count() == count


def test_replaced_tables_are_read_again(spark, scratch):
    write_census(spark, scratch, ["1,a,y", "2,b,n"])
    assert census.distinct_categories(spark, scratch).count() == 4
    write_census(spark, scratch, ["1,a,y", "2,b,n", "3,c,n"])
    assert census.distinct_categories(spark, scratch).count() == 5
    for items in ("x y", "x z z2"):
        lines = spark.createDataFrame([(1, "f", items)], "line_id bigint, source_file string, line string")
        lines.coalesce(1).write.mode("overwrite").parquet(f"{scratch}/basket_text.parquet")
        assert baskets.frequent_itemsets(spark, scratch, num_partitions=3).count() == 2 ** len(items.split()) - 1


def test_nan_cells_are_encoded_but_not_trained_on(spark, scratch):
    write_census(spark, scratch, ["1,a,y", "NaN,b,n", "3,a,n"])
    found = census.encode_features(spark, scratch)
    assert sum(r.features[0] != r.features[0] for r in found.collect()) == 1
    nominal = found.schema["features"].metadata["ml_attr"]["attrs"]["nominal"]
    assert [(a["name"], a["num_vals"]) for a in nominal] == [("job", 2)]
    with pytest.raises(ValueError, match="age"):
        census.census_fit(spark, scratch)


def test_applicant_with_nan_is_set_aside(spark, scratch):
    write_census(spark, scratch, [f"{k % 50},{'ab'[k % 2]},{'yn'[k % 2]}" for k in range(200)])
    write_census(spark, scratch, ["1,a", "NaN,b", "3,new", "4,b"], "applicant_text", "age,job")
    rejected = os.path.join(scratch, "rejected")
    assert census.score_applicants_saved_model(spark, scratch, rejected_path=rejected).count() == 2
    reasons = {r.reason for r in spark.read.parquet(rejected).collect()}
    assert reasons == {"not a finite number in age", "unseen value in job"}


def test_saved_model_goes_where_the_caller_says(spark, scratch):
    write_census(spark, scratch, [f"{k % 50},{'ab'[k % 2]},{'yn'[k % 2]}" for k in range(200)])
    path = os.path.join(scratch, "model")
    assert census.score_with_saved_model(spark, scratch, path).count() > 0 and os.path.isdir(f"{path}/tree")

"""Physical plans keep the properties large inputs need: pruned scans, pushed
filters, map-side aggregation and broadcasts only of bounded tables."""

from __future__ import annotations

from grovecart.plans import baskets, census


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_part_baskets_prune_and_broadcast_parts(spark, sf001):
    plan = _plan(baskets._order_part_baskets(spark, sf001, "p_brand"))
    assert "BroadcastHashJoin" in plan
    assert "partial_collect_set" in plan
    assert "ReadSchema: struct<l_orderkey:bigint,l_partkey:bigint>" in plan
    assert "ReadSchema: struct<p_partkey:bigint,p_brand:string>" in plan


def test_catalogue_baskets_keep_unknown_items_and_prune(spark, sf001):
    plan = _plan(baskets._catalogue_baskets(spark, sf001, "brand"))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    assert "ReadSchema: struct<basket_id:bigint,item_code:string>" in plan


def test_customer_filter_reaches_the_scan(spark, sf001):
    from pyspark.sql import functions as F

    from grovecart.session import table

    scans = table(spark, sf001, "purchases").where(F.col("customer_id").isNotNull()).select("customer_id", "item_code")
    plan = _plan(scans)
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan


def test_header_lines_are_read_with_a_pushed_filter(spark, sf001):
    from pyspark.sql import functions as F

    from grovecart.session import table

    plan = _plan(table(spark, sf001, "census_text").where(F.col("line_no") == 1).select("line"))
    assert "EqualTo(line_no,1)" in plan


def test_census_valid_rows_are_read_back_from_a_written_table(spark, sf001):
    data = census.census_data(spark, sf001)
    plan = _plan(data.valid)
    assert "FileScan parquet" in plan and "census_text" not in plan

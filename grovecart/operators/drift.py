"""How far the values of each column have moved between two tables of untyped rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grovecart.functions.cells import parse_number
from grovecart.operators.encoding import header_frame, long_cells, token
from grovecart.session import reliable
from grovecart.sources.text import Header


def column_drift(earlier: DataFrame, later: DataFrame, header: Header, categorical: list[int]) -> DataFrame:
    """``col_name, is_categorical, earlier_cells, later_cells, distance`` for every column of ``header``.

    In the columns numbered in ``categorical`` every cell counts, null as ``''``, and the distance is
    the total variation between the shares of the values. In others only finite numbers count, and the
    distance is the largest one between the cumulative shares (Kolmogorov-Smirnov). It lies between 0
    and 1, and is null where a side has no cells.

    Cells are counted by value first. The counts are then spread over ranges of values that are summed
    one by one, so neither a frequent value nor a column of distinct numbers fills a task.
    """
    cells = long_cells(earlier, header).withColumns({"n1": F.lit(1), "n2": F.lit(0)}).unionByName(
        long_cells(later, header).withColumns({"n1": F.lit(0), "n2": F.lit(1)})
    )
    is_category = F.col("col_idx").isin(categorical)
    typed = cells.select(
        "col_idx",
        F.when(is_category, token(F.col("value"))).alias("word"),
        F.when(~is_category, parse_number(F.col("value"))).alias("number"),
        "n1",
        "n2",
    ).where(is_category | (F.abs("number") < float("inf")))
    counts = typed.groupBy("col_idx", "word", "number").agg(F.sum("n1").alias("n1"), F.sum("n2").alias("n2"))
    ranged = counts.repartitionByRange("col_idx", "number", "word").withColumn("part", F.spark_partition_id())
    ranged = reliable(ranged, "value-counts")

    column = Window.partitionBy("col_idx")
    before = column.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("col_idx", "part").agg(F.sum("n1").alias("part1"), F.sum("n2").alias("part2"))
    parts = parts.select(
        "col_idx",
        "part",
        *[F.coalesce(F.sum(f"part{k}").over(before), F.lit(0)).alias(f"before{k}") for k in (1, 2)],
        *[F.sum(f"part{k}").over(column).alias(f"all{k}") for k in (1, 2)],
    )
    so_far = Window.partitionBy("col_idx", "part").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumns({f"sum{k}": F.sum(f"n{k}").over(so_far) for k in (1, 2)}).join(parts, ["col_idx", "part"])

    def share(k: int, count: Column) -> Column:
        return F.try_divide(count.cast("double"), F.col(f"all{k}").cast("double"))

    apart = F.abs(share(1, F.col("n1")) - share(2, F.col("n2")))
    gap = F.abs(share(1, F.col("sum1") + F.col("before1")) - share(2, F.col("sum2") + F.col("before2")))
    found = summed.groupBy("col_idx").agg(
        F.sum("n1").alias("n1"), F.sum("n2").alias("n2"), (F.sum(apart) / 2).alias("apart"), F.max(gap).alias("gap")
    )
    return header_frame(earlier.sparkSession, header).join(found, "col_idx", "left").select(
        "col_name",
        is_category.alias("is_categorical"),
        F.coalesce("n1", F.lit(0)).cast("bigint").alias("earlier_cells"),
        F.coalesce("n2", F.lit(0)).cast("bigint").alias("later_cells"),
        # Rounding may carry a sum of shares just past 1.
        F.when(F.col("apart").isNotNull(), F.least(F.when(is_category, F.col("apart")).otherwise(F.col("gap")), F.lit(1.0))).alias("distance"),
    )

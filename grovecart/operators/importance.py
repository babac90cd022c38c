"""Which columns a fitted tree relies on: what happens to its errors when a column's cells change rows."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grovecart.operators.encoding import numbered
from grovecart.operators.table_tree import TableTree, encoded


def column_importance(model: TableTree, rows: DataFrame, order: Column) -> DataFrame:
    """``col_name, test_rows, wrong_rows, moved_wrong_rows, importance`` for every feature column.

    Rows are put in ascending ``order``. A column is moved by giving each row the cell of the next one,
    and the last row that of the first. ``importance`` is by how much the share of wrong predictions
    rises; it is null without rows. Columns that the tree never splits on can't change a prediction
    and aren't scored again.
    """
    points = encoded(rows, model.profile).select(
        F.lit(0).alias("table"), order.alias("place"), "label", vector_to_array("features").alias("cells")
    )
    placed = numbered(points, "table", "place", "bigint").select("code", "label", "cells")
    count = placed.count()
    following = placed.select(F.pmod(F.col("code") - 1, F.lit(max(count, 1))).alias("code"), F.col("cells").alias("next_cells"))
    used = [int(i) for i in model.tree.featureImportances.indices]
    trials = placed.join(following, "code").withColumn("moved", F.explode(F.array(*[F.lit(i) for i in (-1, *used)])))
    cells = F.transform("cells", lambda cell, i: F.when(i == F.col("moved"), F.get("next_cells", i)).otherwise(cell))
    scored = model.tree.transform(trials.select("moved", "label", array_to_vector(cells).alias("features")))
    wrong = dict(scored.groupBy("moved").agg(F.count_if(F.col("prediction") != F.col("label"))).collect())
    plain = wrong.get(-1, 0)
    found = []
    for i, name in enumerate(model.profile.header.names[: model.profile.label_idx]):
        moved = wrong.get(i, plain)
        found.append((name, count, plain, moved, (moved - plain) / count if count else None))
    return rows.sparkSession.createDataFrame(
        found, "col_name string, test_rows bigint, wrong_rows bigint, moved_wrong_rows bigint, importance double"
    )

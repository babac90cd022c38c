"""Frequent itemsets without redundant ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grovecart.operators.rules import rule_candidates


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """``items, freq, is_maximal``: the closed ones of all frequent ``itemsets``.

    An itemset is closed if every larger one that contains it is rarer, and maximal if none is
    frequent. Only itemsets with one item more need a look, as a still larger one can't be more frequent.
    The count of any frequent itemset is the largest count among the closed ones that contain it.
    """
    larger = rule_candidates(itemsets).groupBy(F.col("antecedent").alias("items")).agg(F.max("freq_union").alias("larger"))
    found = itemsets.join(larger, "items", "left").withColumn("is_maximal", F.col("larger").isNull())
    return found.where("is_maximal OR larger < freq").select("items", "freq", "is_maximal")

"""Association rules mined for each group (a store, a region) from that group's baskets alone.

Every group has its own basket count and so its own threshold. One mining run for each group would
not hold up with thousands of groups, and one run for all would need the lowest threshold everywhere.
So groups whose thresholds lie within a factor of two are mined together, which takes at most as many
runs as the largest group's basket count has binary digits. Items carry their group, so no itemset
spans two groups, and a group's own threshold is applied to what its run finds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grovecart.operators.itemsets import frequent_itemsets, single_item_counts
from grovecart.operators.rules import rules_by_join
from grovecart.session import reliable


def group_thresholds(baskets: DataFrame, min_support: float, min_baskets: int) -> DataFrame:
    """``group, n, need, band`` of each group with enough baskets for a frequent itemset.

    ``need`` is the count that makes an itemset frequent; groups of one ``band`` have needs within
    a factor of two.
    """
    need = F.greatest(F.ceil(F.lit(float(min_support)) * F.col("n")), F.lit(min_baskets), F.lit(1))
    return (
        baskets.groupBy("group")
        .agg(F.count("*").alias("n"))
        .withColumn("need", need.cast("bigint"))
        .where("need <= n")
        .withColumn("band", F.length(F.bin("need")))
    )


def rules_by_group(
    baskets: DataFrame,
    min_support: float,
    min_confidence: float,
    min_baskets: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Single-consequent rules of each group of ``baskets`` (``group, items``).

    An itemset is frequent in a group when at least ``ceil(min_support * n)`` of its ``n`` baskets, and
    no fewer than ``min_baskets``, hold it. Each run is spread over ``num_partitions`` tasks, so a group
    with most of the baskets doesn't end in one task. Returns ``group, antecedent, consequent,
    freq_union, confidence, support, lift``. Baskets without a group (null) are in no group.
    """
    baskets = baskets.where("group IS NOT NULL")
    thresholds = reliable(group_thresholds(baskets, min_support, min_baskets), "group-thresholds")
    tagged = reliable(
        baskets.join(thresholds, "group").select(
            "band",
            F.transform("items", lambda item: F.struct(F.col("group"), item.alias("item"))).alias("items"),
        ),
        "group-baskets",
    )
    bands = thresholds.groupBy("band").agg(F.sum("n").alias("n"), F.min("need").alias("need")).collect()
    # Half a basket below the count, so that rounding the share can't move the threshold.
    mined = [
        frequent_itemsets(tagged.where(F.col("band") == b.band), (b.need - 0.5) / b.n, num_partitions).itemsets
        for b in bands
    ]
    none = tagged.where("false").select("items", F.lit(0).cast("bigint").alias("freq"))
    found = reduce(DataFrame.unionByName, mined, none).withColumn("group", F.get("items", F.lit(0))["group"])
    itemsets = reliable(found.join(thresholds, "group").where("freq >= need").select("items", "freq"), "group-itemsets")

    def plain(column: str):
        return F.transform(column, lambda tagged_item: tagged_item["item"]).alias(column)

    rules = rules_by_join(itemsets, min_confidence).withColumn("item", F.get("consequent", F.lit(0)))
    rules = rules.join(single_item_counts(itemsets), "item").withColumn("group", F.col("item")["group"])
    return rules.join(thresholds, "group").select(
        "group",
        plain("antecedent"),
        plain("consequent"),
        "freq_union",
        "confidence",
        (F.col("freq_union") / F.col("n")).alias("support"),
        (F.col("confidence") * F.col("n") / F.col("freq_item")).alias("lift"),
    )

"""Using mined rules: find the rules that a set of items triggers, and rank rules for a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def triggered_rules(holders: DataFrame, rules: DataFrame, item_counts: DataFrame) -> DataFrame:
    """Pair each row of ``holders`` with the rules whose whole antecedent is among its ``items``.

    Each rule is looked up under the rarest item of its antecedent only (``item_counts`` has
    ``item, freq_item``), so a holder meets a rule at most once and an item that nearly everyone
    has brings few candidates. ``items`` must be free of repeats.
    """
    members = rules.select("antecedent", F.explode("antecedent").alias("item")).join(item_counts, "item")
    rarest = members.groupBy("antecedent").agg(F.min(F.struct("freq_item", "item"))["item"].alias("rarest"))
    keyed = rules.join(rarest, "antecedent")
    return (
        holders.withColumn("rarest", F.explode("items"))
        .join(keyed, "rarest")
        .where(F.size(F.array_except("antecedent", "items")) == 0)
        .drop("rarest")
    )


def top_rules_by_lift(rules: DataFrame, k: int) -> DataFrame:
    """The ``k`` rules with the highest lift for each consequent, with their ``rank``.

    For one consequent, lifts order as the ratios of ``freq_union`` to the antecedent's count. These
    are compared as decimals of 25 places, in which counts up to a trillion give equal values only if
    the ratios are equal. Ties go to the larger ``freq_union``, then to the first antecedent.
    """
    freq_antecedent = F.round(F.col("freq_union") / F.col("confidence"))
    ratio = F.col("freq_union").cast("decimal(38,25)") / freq_antecedent.cast("decimal(13,0)")
    order = Window.partitionBy("consequent").orderBy(ratio.desc(), F.desc("freq_union"), "antecedent")
    return rules.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

"""Association rules rebuilt relationally from frequent itemsets.

The hand-built route: every frequent itemset of k >= 2 items yields k
leave-one-out candidates ``(S - {y}) => y``; each candidate's antecedent is looked
up among the frequent itemsets by an equi-join on the sorted item list (every
subset of a frequent itemset is frequent, so none is lost); confidence is the
ratio of the two counts and a threshold keeps the confident rules. The library
route (:func:`grovecart.operators.itemsets.association_rules`) must give the same
rules, which :func:`rule_route_agreement` checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rule_candidates(itemsets: DataFrame) -> DataFrame:
    """``antecedent, consequent, freq_union`` for each item of each k >= 2 itemset.

    Single-item sets are filtered out before the explode, so they emit nothing.
    """
    multi = itemsets.where(F.size("items") > 1).select(
        F.array_sort("items").alias("items"), F.col("freq").alias("freq_union")
    )
    exploded = multi.select("items", "freq_union", F.explode("items").alias("y"))
    return exploded.select(
        F.array_except(F.col("items"), F.array(F.col("y"))).alias("antecedent"),
        F.array(F.col("y")).alias("consequent"),
        "freq_union",
    )


def antecedent_support(itemsets: DataFrame) -> DataFrame:
    """``antecedent, freq_antecedent``: every itemset keyed by its sorted item list."""
    return itemsets.select(
        F.array_sort("items").alias("antecedent"), F.col("freq").alias("freq_antecedent")
    )


def join_rule_support(candidates: DataFrame, support: DataFrame) -> DataFrame:
    """Inner equi-join of candidates to antecedent counts on the sorted antecedent."""
    return candidates.join(support, "antecedent", "inner").select(
        "antecedent", "consequent", "freq_union", "freq_antecedent"
    )


def rule_confidence(joined: DataFrame) -> DataFrame:
    """Confidence of every joined candidate, before any threshold."""
    return joined.withColumn(
        "confidence", F.col("freq_union").cast("double") / F.col("freq_antecedent").cast("double")
    )


def confident_rules(scored: DataFrame, min_confidence: float = 0.6) -> DataFrame:
    """Rules whose confidence is at or above the threshold (equality kept)."""
    return scored.where(F.col("confidence") >= F.lit(float(min_confidence)))


def rules_by_join(itemsets: DataFrame, min_confidence: float = 0.6) -> DataFrame:
    """The whole hand-built route: ``antecedent, consequent, freq_union, freq_antecedent, confidence``."""
    joined = join_rule_support(rule_candidates(itemsets), antecedent_support(itemsets))
    return confident_rules(rule_confidence(joined), min_confidence)


def rule_stage_counts(itemsets: DataFrame, min_confidence: float = 0.6) -> DataFrame:
    """One row: ``candidates, itemsets, scored_rules, kept_rules``.

    All four counts come from one aggregation over a tagged union of the stages,
    so the itemsets are read once per stage and no join of counts is needed.
    """
    candidates = rule_candidates(itemsets)
    scored = rule_confidence(join_rule_support(candidates, antecedent_support(itemsets)))
    tagged = (
        candidates.select(F.lit("candidate").alias("stage"), F.lit(None).cast("double").alias("c"))
        .unionByName(itemsets.select(F.lit("itemset").alias("stage"), F.lit(None).cast("double").alias("c")))
        .unionByName(scored.select(F.lit("scored").alias("stage"), F.col("confidence").alias("c")))
    )
    return tagged.agg(
        F.count_if(F.col("stage") == "candidate").cast("bigint").alias("candidates"),
        F.count_if(F.col("stage") == "itemset").cast("bigint").alias("itemsets"),
        F.count_if(F.col("stage") == "scored").cast("bigint").alias("scored_rules"),
        F.count_if((F.col("stage") == "scored") & (F.col("c") >= F.lit(float(min_confidence))))
        .cast("bigint")
        .alias("kept_rules"),
    )


def rule_route_agreement(
    library_rules: DataFrame, join_rules: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Rules present in only one route, or whose confidences differ.

    Returns ``antecedent, consequent, side`` with side ``library_only``,
    ``join_only`` or ``confidence_differs``; agreeing routes give no rows.
    """
    lib = library_rules.select("antecedent", "consequent", F.col("confidence").alias("c_lib"))
    own = join_rules.select("antecedent", "consequent", F.col("confidence").alias("c_join"))
    both = lib.join(own, ["antecedent", "consequent"], "full_outer")
    side = (
        F.when(F.col("c_join").isNull(), F.lit("library_only"))
        .when(F.col("c_lib").isNull(), F.lit("join_only"))
        .when(F.abs(F.col("c_lib") - F.col("c_join")) > F.lit(tolerance), F.lit("confidence_differs"))
    )
    return both.select("antecedent", "consequent", side.alias("side")).where(F.col("side").isNotNull())

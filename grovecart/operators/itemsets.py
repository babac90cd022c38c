"""Frequent itemsets and association rules with Spark ML's parallel FP-growth.

Baskets are ``items array<string>`` rows without repeats. An itemset is frequent
when its count reaches ``ceil(min_support * N)`` computed in double precision,
where ``N`` counts every non-null basket, empty ones included. Rules have exactly
one consequent item; ``confidence = freq(X ∪ {y}) / freq(X)``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark import StorageLevel

from grovecart.operators.rules import rules_by_join
from grovecart.session import bounded_broadcast, new_output_dir, reliable

RULE_COLUMNS = ("antecedent", "consequent", "freq_union", "confidence", "support", "lift")


def baskets_from_rows(rows: DataFrame, keys: list[str] | tuple[str, ...], item: Column | str) -> DataFrame:
    """One basket per distinct key: the set of its distinct non-null items.

    Every key that occurs counts as a basket, even when all its items are null.
    ``collect_set`` aggregates map-side first, so repeated rows (re-deliveries,
    repeated scans) are dropped before the shuffle and a basket never holds more
    than its distinct items.
    """
    item_col = F.col(item) if isinstance(item, str) else item
    return (
        rows.select(*[F.col(k) for k in keys], item_col.alias("_item"))
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_set("_item")).alias("items"))
    )


def baskets_of_frequent_items(
    rows: DataFrame,
    keys: list[str] | tuple[str, ...],
    item: Column | str,
    min_support: float,
    max_broadcast_items: int = 2_000_000,
) -> DataFrame:
    """Baskets as :func:`baskets_from_rows`, holding only items that can be frequent.

    For keys whose groups are not bounded (a shared loyalty card seen in every
    store), collecting every distinct item into one row would gather an unbounded
    group in one task. An item in fewer than ``ceil(min_support * N)`` baskets
    cannot be in any frequent itemset, so such items are dropped first: distinct
    (key, item) pairs are counted per item (the pairs are hash-partitioned on key
    and item, so a hot key spreads over many tasks), and only the frequent items,
    a set bounded by the average basket size over ``min_support``, are kept by a
    broadcast semi join. Every key still yields a basket, empty if none of its
    items is frequent, so N and the mining thresholds are unchanged.
    """
    item_col = F.col(item) if isinstance(item, str) else item
    keyed = rows.select(*[F.col(k) for k in keys], item_col.alias("_item"))
    # The distinct pairs feed the key count, the item counts and the baskets, so
    # they are shuffled once and stored.
    pairs = reliable(keyed.distinct(), "basket-pairs")
    all_keys = pairs.select(*keys).distinct()
    n = all_keys.count()
    need = math.ceil(min_support * n)
    pairs = pairs.where(F.col("_item").isNotNull())
    frequent = pairs.groupBy("_item").count().where(F.col("count") >= F.lit(need)).select("_item")
    kept = pairs.join(bounded_broadcast(frequent, max_broadcast_items), "_item", "left_semi")
    sets = kept.groupBy(*keys).agg(F.array_sort(F.collect_set("_item")).alias("items"))
    return all_keys.join(sets, list(keys), "left").select(
        *keys, F.coalesce(F.col("items"), F.array().cast("array<string>")).alias("items")
    )


@dataclass
class MinedItemsets:
    """Result of one mining run.

    ``itemsets`` has ``items`` (sorted by code point) and ``freq``. They read the stored mining output, so
    later steps never mine again.
    """

    path: str
    itemsets: DataFrame
    n_baskets: int
    min_support: float

    @cached_property
    def model(self) -> FPGrowthModel:
        """The fitted model, loaded when it is first asked for."""
        return FPGrowthModel.load(self.path)


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float = 0.3,
    num_partitions: int | None = None,
    items_col: str = "items",
) -> MinedItemsets:
    """Mine every frequent itemset of the non-null baskets.

    ``num_partitions`` spreads the conditional FP-trees over that many tasks
    (default: the session's shuffle partitions).
    """
    spark = baskets.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Baskets are one aggregation away from their source, so they are cached while
    # they are counted and mined: a lost executor recomputes its share from that
    # short plan.
    kept = (
        baskets.select(F.col(items_col).alias("items"))
        .where(F.col("items").isNotNull())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    n = kept.count()
    fp = FPGrowth(
        itemsCol="items",
        minSupport=min_support,
        minConfidence=0.0,
        numPartitions=num_partitions,
    )
    path = new_output_dir(spark, "itemsets")
    try:
        fp.fit(kept).save(path)
    finally:
        kept.unpersist()
    found = spark.read.parquet(f"{path}/data")
    itemsets = found.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq"))
    return MinedItemsets(path, itemsets, n, min_support)


def association_rules(mined: MinedItemsets, min_confidence: float = 0.6) -> DataFrame:
    """Rules generated by the library from the mined itemsets.

    Returns ``antecedent, consequent, freq_union, confidence, support, lift`` with
    both item lists sorted by code point. ``freq_union`` is recovered exactly from
    the library's support, and ``lift = confidence * N / freq({y})``.
    """
    n = mined.n_baskets
    # The model was fitted with a zero confidence floor, so its rule table holds
    # every scored rule; the threshold (equality kept) is applied here.
    rules = mined.model.associationRules.where(
        F.col("confidence") >= F.lit(float(min_confidence))
    ).select(
        F.array_sort("antecedent").alias("antecedent"),
        F.array_sort("consequent").alias("consequent"),
        F.col("confidence"),
        F.round(F.col("support") * F.lit(float(n))).cast("bigint").alias("freq_union"),
    )
    return with_rule_measures(rules, mined.itemsets, n)


def single_item_counts(itemsets: DataFrame) -> DataFrame:
    """``item, freq_item`` for the frequent single items (bounded by the item count)."""
    return itemsets.where(F.size("items") == 1).select(
        F.get(F.col("items"), 0).alias("item"), F.col("freq").alias("freq_item")
    )


def with_rule_measures(rules: DataFrame, itemsets: DataFrame, n: int) -> DataFrame:
    """Add ``support`` and ``lift`` to rules that carry ``freq_union`` and ``confidence``."""
    singles = single_item_counts(itemsets)
    joined = rules.join(singles, F.get(rules["consequent"], 0) == singles["item"])
    return joined.select(
        "antecedent",
        "consequent",
        "freq_union",
        "confidence",
        (F.col("freq_union") / F.lit(float(n))).alias("support"),
        (F.col("confidence") * F.lit(float(n)) / F.col("freq_item")).alias("lift"),
    )


def mine_rules(
    baskets: DataFrame,
    min_support: float,
    min_confidence: float,
    num_partitions: int | None = None,
) -> tuple[MinedItemsets, DataFrame]:
    """Mine itemsets and derive their rules, the same as :func:`association_rules`, by joins."""
    mined = frequent_itemsets(baskets, min_support, num_partitions)
    return mined, with_rule_measures(rules_by_join(mined.itemsets, min_confidence), mined.itemsets, mined.n_baskets)

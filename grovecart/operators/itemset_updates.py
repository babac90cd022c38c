"""Frequent itemsets kept up to date with deliveries of scans, without mining all baskets again.

A state knows the exact counts of all itemsets that more than ``bound`` baskets hold, and ``bound`` is
kept below the count that makes an itemset frequent. A delivery changes some baskets. An itemset
that isn't known can then pass the new bound only if it is among the itemsets of these changed baskets
that occur there more often than the bound rises. So the changed baskets alone are mined, and only what
is new in them is counted in the older baskets. The bound may rise by about half as much as the frequent
count does, or by an eighth of the distance between the two. Where many baskets change but few are new, that
can use up the distance; then all baskets are mined afresh, once for many deliveries.

Each state lies in a folder of its own and is built from the one before it, which stays as it was. A
delivery can therefore be run again.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SETS = "items array<string>, freq bigint, frequent boolean, was_frequent boolean"
BASKETS = "basket_id bigint, items array<string>, times int"


@dataclass(frozen=True)
class ItemsetState:
    """Where a state lies, how many baskets it covers, its bound, and the folders of all basket changes."""

    path: str
    baskets: int
    bound: int
    logs: tuple[str, ...]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ItemsetState":
        """The state in a folder; its numbers are kept as metadata of the counts there."""
        numbers = spark.read.parquet(f"{path}/sets").schema["freq"].metadata
        return cls(path, numbers["baskets"], numbers["bound"], tuple(numbers["logs"]))

    def sets(self, spark: SparkSession) -> DataFrame:
        """``items, freq, frequent, was_frequent`` of all known itemsets, the latter as of the state before."""
        return spark.read.schema(SETS).parquet(f"{self.path}/sets") if self.path else spark.createDataFrame([], SETS)


def frequent_count(baskets: int, min_support: float, min_freq: int) -> int:
    """The count that makes an itemset frequent."""
    return max(math.ceil(min_support * baskets), min_freq)


def read_changes(spark: SparkSession, logs: tuple[str, ...]) -> DataFrame:
    """``basket_id, items, times``: each basket as it came (``times`` 1) and as it was replaced (-1)."""
    return spark.read.schema(BASKETS).parquet(*logs) if logs else spark.createDataFrame([], BASKETS)


def basket_changes(scans: DataFrame, before: DataFrame) -> DataFrame:
    """What a delivery of ``basket_id, item`` changes in the baskets ``before``, as such rows.

    Baskets only ever grow, so the largest version of a basket is its latest. Scans and versions are
    gathered in one shuffle. A scan without a ``basket_id`` belongs to no earlier basket.
    """
    no_items = F.lit(None).cast("array<string>")
    versions = before.where("times > 0 AND basket_id IS NOT NULL")
    rows = scans.select("basket_id", "item", no_items.alias("version"), F.lit(True).alias("scanned")).union(
        versions.select("basket_id", F.lit(None).cast("string"), "items", F.lit(False))
    )
    both = rows.groupBy("basket_id").agg(
        F.collect_set("item").alias("arrived"), F.max_by("version", F.size("version")).alias("old"), F.bool_or("scanned").alias("scanned")
    )
    both = both.where(F.col("scanned") & (F.col("old").isNull() | (F.size(F.array_except("arrived", "old")) > 0)))
    grown = F.array_sort(F.array_union(F.coalesce("old", F.array().cast("array<string>")), "arrived"))
    versions = F.array(
        F.struct(grown.alias("items"), F.lit(1).alias("times")),
        F.struct(F.col("old").alias("items"), F.lit(-1).alias("times")),
    )
    return both.select("basket_id", F.inline(versions)).where("items IS NOT NULL")


def item_list(items: list[str]) -> Column:
    """The items as one constant."""
    return F.from_json(F.lit(json.dumps(items)), "array<string>")


def count_in(baskets: DataFrame, sets: DataFrame, common: Column) -> DataFrame:
    """``items, freq``: for each set that a version in ``baskets`` holds, how that changes its count.

    A set is looked up under its rarest item only. ``common`` lists the common items, the rarest first;
    any other item is rarer than these.
    """
    rarest = F.coalesce(F.get(F.array_except("items", common), F.lit(0)), F.get(F.array_intersect(common, "items"), F.lit(0)))
    held = baskets.select(F.col("items").alias("basket"), "times", F.explode("items").alias("rarest"))
    held = held.join(sets.select("items", rarest.alias("rarest")), "rarest")
    return held.where(F.size(F.array_except("items", "basket")) == 0).select("items", F.col("times").cast("bigint").alias("freq"))


def mined(baskets: DataFrame, count: int, at_least: int) -> DataFrame:
    """Itemsets of two items or more that ``at_least`` of the ``count`` baskets hold."""
    # Half a basket below the count, so that rounding the share can't move the threshold.
    model = FPGrowth(itemsCol="items", minSupport=(at_least - 0.5) / count).fit(baskets.select("items"))
    return model.freqItemsets.where(F.size("items") > 1).select(F.array_sort("items").alias("items"))


@dataclass(frozen=True)
class Delivery:
    """A delivery whose baskets are stored: the state that it leads to, and which itemsets can be new in it.

    These are held by ``rise`` of the ``changed`` baskets or, if all are to be mined ``afresh``, by more than
    the bound of all baskets.
    """

    state: ItemsetState
    need: int
    changed: int
    rise: int
    afresh: bool


def take_baskets(
    spark: SparkSession, old: ItemsetState, scans: DataFrame, path: str, min_support: float, min_freq: int
) -> Delivery:
    """Store what ``scans`` change in the baskets. Of the state before, only numbers and baskets are used."""
    log = f"{path}/baskets"
    basket_changes(scans, read_changes(spark, old.logs)).write.mode("overwrite").parquet(log)
    numbers = read_changes(spark, (log,)).agg(F.coalesce(F.sum("times"), F.lit(0)), F.count_if(F.col("times") > 0))
    new, changed = numbers.first()
    baskets = old.baskets + new
    need = frequent_count(baskets, min_support, min_freq)
    # A few large baskets with the same items share vast numbers of itemsets, so a small delivery is not
    # mined down to the two or three baskets that its size suggests: it may use part of the distance left.
    left = math.ceil((need - old.bound) / 8)
    rise = max(need // 2 - old.bound + 1, math.ceil(min_support * changed / 2), left, math.ceil(need / 50), 2)
    afresh = changed > 0 and old.bound + rise > need
    bound = need // 2 if afresh else old.bound + rise - 1 if changed >= rise else old.bound + changed
    return Delivery(ItemsetState(path, baskets, bound, (*old.logs, log)), need, changed, rise, afresh)


def find_candidates(spark: SparkSession, delivery: Delivery) -> list[str]:
    """Store the itemsets that can be new with a delivery; return the items above its bound, the rarest first."""
    state = delivery.state
    versions = read_changes(spark, state.logs)
    item_counts = versions.select(F.explode("items").alias("item"), "times").groupBy("item").agg(F.sum("times").alias("freq"))
    # Items above the bound are few: at most the mean basket size times 2 / min_support.
    above = sorted(item_counts.where(F.col("freq") > state.bound).collect(), key=lambda r: (r.freq, r.item))
    common = [r.item for r in above]
    among = F.array_intersect("items", item_list(common)).alias("items")
    found = spark.createDataFrame([], "items array<string>")
    if delivery.afresh:
        # Replaced versions are mined too; they only add candidates, which are counted exactly.
        everything = versions.where("times > 0").select(among)
        found = mined(everything, everything.count(), state.bound + 1)
    elif delivery.changed >= delivery.rise:
        changes = read_changes(spark, state.logs[-1:])
        found = mined(changes.where("times > 0").select(among), delivery.changed, delivery.rise)
    found.write.mode("overwrite").parquet(f"{state.path}/found")
    return common


def update_counts(spark: SparkSession, old: ItemsetState, delivery: Delivery, common: list[str]) -> ItemsetState:
    """Write the counts of all itemsets known after a delivery: all old and new ones are added up in one shuffle."""
    state = delivery.state
    known = old.sets(spark).where((F.col("freq") > old.bound) | (F.size("items") == 1)).select("items", "freq", "frequent")
    others = known.where(F.size("items") > 1)
    found = spark.read.schema("items array<string>").parquet(f"{state.path}/found").join(others, "items", "left_anti")
    changes = read_changes(spark, state.logs[-1:])
    items = item_list(common)
    versions = read_changes(spark, state.logs).select(F.array_intersect("items", items).alias("items"), "times")
    # Single items are always known.
    added = changes.select(F.explode(F.transform("items", lambda item: F.array(item))).alias("items"), F.col("times").cast("bigint").alias("freq"))
    added = added.union(count_in(changes, others, items)).union(count_in(versions.where(F.size("items") > 1), found, items))
    sets = (
        known.union(added.withColumn("frequent", F.lit(False)))
        .groupBy("items")
        .agg(F.sum("freq").alias("freq"), F.bool_or("frequent").alias("was_frequent"))
        .select("items", "freq", (F.col("freq") >= delivery.need).alias("frequent"), "was_frequent")
        .withMetadata("freq", {"baskets": state.baskets, "bound": state.bound, "logs": list(state.logs)})
    )
    sets.write.mode("overwrite").parquet(f"{state.path}/sets")
    return state


def deliver_in_turn(
    spark: SparkSession,
    previous: ItemsetState | None,
    deliveries: list[tuple[DataFrame, str]],
    min_support: float,
    min_freq: int = 1,
) -> list[ItemsetState]:
    """Take in one delivery after the other, each with the folder for its state, as :func:`deliver` does.

    Small deliveries leave a cluster idle while their Spark jobs start. So while the itemsets of one are
    counted, the baskets of the next are stored and mined already, which doesn't depend on these counts.
    """
    start = previous or ItemsetState("", 0, 0, ())
    inherited = inheritable_thread_target(spark)
    with ThreadPoolExecutor(1) as storing, ThreadPoolExecutor(2) as mining:
        taken: list[Future[Delivery]] = []
        candidates: list[Future[list[str]]] = []
        for scans, path in deliveries:
            def take(before=taken[-1] if taken else None, scans=scans, path=path) -> Delivery:
                return take_baskets(spark, before.result().state if before else start, scans, path, min_support, min_freq)

            taken.append(storing.submit(inherited(take)))
            candidates.append(mining.submit(inherited(lambda own=taken[-1]: find_candidates(spark, own.result()))))
        states = [start]
        for delivery, common in zip(taken, candidates):
            states.append(update_counts(spark, states[-1], delivery.result(), common.result()))
    return states[1:]


def deliver(
    spark: SparkSession, previous: ItemsetState | None, scans: DataFrame, path: str, min_support: float, min_freq: int = 1
) -> ItemsetState:
    """Take in ``scans`` (``basket_id, item``) and write the next state to ``path``, replacing one there.

    An itemset is frequent when at least ``ceil(min_support * n)`` of all ``n`` baskets so far hold it, and
    no fewer than ``min_freq``. Rows that came before change nothing.
    """
    return deliver_in_turn(spark, previous, [(scans, path)], min_support, min_freq)[0]

"""Jobs on till scans that go beyond one set of rules: rules of each store, the best rules of each
item, how rules hold later, and what to suggest to each customer.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecart.operators import itemsets as fim
from grovecart.operators.grouped_rules import rules_by_group
from grovecart.operators.itemset_updates import ItemsetState, deliver_in_turn
from grovecart.operators.rule_use import top_rules_by_lift, triggered_rules
from grovecart.operators.significance import with_p_value, with_q_value
from grovecart.plans.baskets import PURCHASE_ITEM_RULES_SQL, purchase_item_rules, rules_sql, till_baskets
from grovecart.session import new_output_dir, reliable, table


def basket_rules_by_store(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = 0.02,
    min_confidence: float = 0.3,
    min_baskets: int = 5,
    num_partitions: int = 10,
) -> DataFrame:
    """Item rules of each store's own till baskets; other stores' rows don't affect them."""
    baskets = fim.baskets_from_rows(table(spark, tables_dir, "purchases"), ["store_id", "basket_id"], "item_code")
    rules = rules_by_group(
        baskets.withColumnRenamed("store_id", "group"), min_support, min_confidence, min_baskets, num_partitions
    )
    return rules.withColumnRenamed("group", "store_id")


def rule_lift_report(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each item that rules lead to, its ``k`` rules with the highest lift."""
    return top_rules_by_lift(purchase_item_rules(spark, tables_dir), k).select(
        "consequent", "rank", "antecedent", "lift", "confidence", "support", "freq_union"
    )


def dated_baskets(spark: SparkSession, tables_dir: str, split_at: datetime) -> DataFrame:
    """``items`` of each till basket, and whether its first scan came before ``split_at`` (``early``)."""
    scans = table(spark, tables_dir, "purchases")
    early = F.min("scanned_at").cast("timestamp_ntz") < F.lit(split_at.isoformat()).cast("timestamp_ntz")
    baskets = scans.groupBy("basket_id").agg(F.array_sort(F.collect_set("item_code")).alias("items"), early.alias("early"))
    return reliable(baskets, "dated-baskets")


def rules_on_later_baskets(baskets: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Rules of the early baskets, with how many later ones hold the antecedent and the whole rule.

    ``antecedent, consequent, confidence, late_baskets, late_union``.
    """
    mined, found = fim.mine_rules(baskets.where("early"), min_support, min_confidence)
    rules = reliable(found.select("antecedent", "consequent", "confidence"), "early-rules")
    later = triggered_rules(
        baskets.where("NOT early").select("items"), rules, fim.single_item_counts(mined.itemsets)
    )
    outcomes = later.groupBy("antecedent", "consequent").agg(
        F.count("*").alias("late_baskets"),
        F.count_if(F.array_contains("items", F.get("consequent", F.lit(0)))).alias("late_union"),
    )
    joined = rules.join(outcomes, ["antecedent", "consequent"], "left")
    return joined.fillna(0, ["late_baskets", "late_union"])


def rule_backtest(
    spark: SparkSession,
    tables_dir: str,
    split_at: datetime = datetime(2026, 5, 24),
    min_support: float = 0.01,
    min_confidence: float = 0.3,
) -> DataFrame:
    """Mine rules from the baskets before ``split_at`` and measure their confidence on the later ones.

    A basket belongs to the time of its first scan. A rule whose antecedent no later basket holds has
    no later confidence and doesn't hold.
    """
    rules = rules_on_later_baskets(dated_baskets(spark, tables_dir, split_at), min_support, min_confidence)
    return rules.withColumn("late_confidence", F.try_divide("late_union", "late_baskets")).withColumn(
        "holds", F.coalesce(F.col("late_confidence") >= min_confidence, F.lit(False))
    )


def rule_significance(
    spark: SparkSession,
    tables_dir: str,
    split_at: datetime = datetime(2026, 5, 24),
    min_support: float = 0.005,
    min_confidence: float = 0.2,
    false_share: float = 0.05,
) -> DataFrame:
    """Test rules of the baskets before ``split_at`` on the later ones.

    A rule is significant if its antecedent and consequent meet in later baskets more often than chance
    explains, with at most a share of ``false_share`` false ones expected among all rules found significant.
    """
    baskets = dated_baskets(spark, tables_dir, split_at)
    late = baskets.where("NOT early")
    total = late.count()
    rules = rules_on_later_baskets(baskets, min_support, min_confidence).drop("confidence")
    items = late.select(F.explode("items").alias("item")).groupBy(F.array("item").alias("consequent"))
    counted = rules.join(items.agg(F.count("*").alias("late_consequent")), "consequent", "left").fillna(0, ["late_consequent"])
    tests = counted.select(
        "*", F.lit(total).alias("total"), F.col("late_consequent").alias("marked"), F.col("late_baskets").alias("drawn"), F.col("late_union").alias("found")
    )
    return with_q_value(reliable(with_p_value(tests), "rule-tests")).select(
        "antecedent", "consequent", "late_baskets", "late_consequent", "late_union", "p_value", "q_value",
        (F.col("q_value") <= false_share).alias("significant"),
    )


def customer_item_recommendations(
    spark: SparkSession, tables_dir: str, min_support: float = 0.005, min_confidence: float = 0.2
) -> DataFrame:
    """Items that rules suggest to each loyalty customer and that the customer hasn't bought yet."""
    scans = table(spark, tables_dir, "purchases")
    mined, found = fim.mine_rules(till_baskets(scans), min_support, min_confidence)
    rules = reliable(found.select("antecedent", "consequent", "confidence"), "item-rules")
    item_counts = fim.single_item_counts(mined.itemsets)
    # A shared card can hold any number of items. Rules speak only of frequent ones, whose number
    # the support bounds, so only those are gathered.
    bought = scans.where("customer_id IS NOT NULL").join(
        item_counts.withColumnRenamed("item", "item_code"), "item_code", "left_semi"
    )
    customers = fim.baskets_from_rows(bought, ["customer_id"], "item_code")
    suggested = F.get("consequent", F.lit(0))
    return (
        triggered_rules(customers, rules, item_counts)
        .where(~F.array_contains("items", suggested))
        .groupBy("customer_id", suggested.alias("item_code"))
        .agg(F.count("*").alias("rules"), F.max("confidence").alias("confidence"))
    )


def run_weeks(
    spark: SparkSession, purchases: DataFrame, weeks: list[date], previous: ItemsetState | None, state_dir: str,
    min_support: float = 0.01, min_freq: int = 5,
) -> list[ItemsetState]:
    """Take in the scans received in each week from its Monday on, one week after the other.

    Each week's state goes to a folder of that name. ``previous`` is the state before the first of them.
    """
    received = F.col("received_at").cast("timestamp_ntz")

    def scans(week: date) -> DataFrame:
        start, end = (F.lit(day.isoformat()).cast("timestamp_ntz") for day in (week, week + timedelta(days=7)))
        return purchases.where((received >= start) & (received < end)).select("basket_id", F.col("item_code").alias("item"))

    deliveries = [(scans(week), f"{state_dir}/{week.isoformat()}") for week in weeks]
    return deliver_in_turn(spark, previous, deliveries, min_support, min_freq)


def weekly_itemset_changes(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, min_support: float = 0.01, min_freq: int = 5
) -> DataFrame:
    """Which itemsets became frequent, and which ceased to be, with each week's delivery of till scans.

    Weeks are taken in one after the other, each from the state that the week before left in ``state_dir``.
    """
    purchases = table(spark, tables_dir, "purchases")
    state_dir = state_dir or new_output_dir(spark, "weekly-itemsets")
    monday = F.date_trunc("week", "received_at").cast("date").alias("week")
    weeks = sorted(r.week for r in purchases.select(monday).distinct().collect())
    turned = []
    for week, state in zip(weeks, run_weeks(spark, purchases, weeks, None, state_dir, min_support, min_freq)):
        sets = state.sets(spark).where("frequent <> was_frequent")
        turned.append(
            sets.select(
                F.lit(week).alias("week"),
                "items",
                F.when(F.col("frequent"), "entered").otherwise("left").alias("change"),
                "freq",
                F.lit(state.baskets).cast("bigint").alias("baskets"),
            )
        )
    none = spark.createDataFrame([], "week date, items array<string>, change string, freq bigint, baskets bigint")
    return reduce(DataFrame.union, turned, none)


# ---------------------------------------------------------------- reference SQL

RULE_LIFT_REPORT_SQL = f"""
SELECT consequent, CAST(rank AS INTEGER) AS rank, antecedent, lift, confidence, support, freq_union
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY consequent ORDER BY confidence DESC, freq_union DESC, antecedent
  ) AS rank
  FROM ({PURCHASE_ITEM_RULES_SQL})
)
WHERE rank <= 5"""

_DATED = (
    "(SELECT basket_id, item_code, min(scanned_at) OVER (PARTITION BY basket_id) "
    "< TIMESTAMP '2026-05-24' AS early FROM purchases)"
)
_EARLY_RULES = rules_sql(
    f"SELECT DISTINCT basket_id AS bid FROM {_DATED} WHERE early",
    f"SELECT DISTINCT basket_id AS bid, item_code AS item FROM {_DATED} WHERE early",
    0.01,
    0.3,
)
RULE_BACKTEST_SQL = f"""
WITH rules AS MATERIALIZED ({_EARLY_RULES}),
late AS MATERIALIZED (
  SELECT list(DISTINCT item_code) AS items FROM {_DATED} WHERE NOT early GROUP BY basket_id
),
outcomes AS (
  SELECT antecedent, consequent, any_value(confidence) AS confidence, count(items) AS late_baskets,
         count(*) FILTER (WHERE list_has_all(items, consequent)) AS late_union
  FROM rules LEFT JOIN late ON list_has_all(items, antecedent)
  GROUP BY antecedent, consequent
)
SELECT *, late_union / nullif(late_baskets, 0) AS late_confidence,
       coalesce(late_union / nullif(late_baskets, 0) >= 0.3, false) AS holds
FROM outcomes"""

CUSTOMER_ITEM_RECOMMENDATIONS_SQL = f"""
WITH rules AS MATERIALIZED ({PURCHASE_ITEM_RULES_SQL}),
customers AS MATERIALIZED (
  SELECT customer_id, list(DISTINCT item_code) AS items
  FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, consequent[1] AS item_code, count(*) AS rules, max(confidence) AS confidence
FROM customers JOIN rules ON list_has_all(items, antecedent) AND NOT list_has_all(items, consequent)
GROUP BY ALL"""

REFERENCE_SQL = {
    "rule_lift_report": RULE_LIFT_REPORT_SQL,
    "rule_backtest": RULE_BACKTEST_SQL,
    "customer_item_recommendations": CUSTOMER_ITEM_RECOMMENDATIONS_SQL,
}

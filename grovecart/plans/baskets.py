"""Basket-mining jobs: which things go together, over each kind of basket table.

Each job builds one basket per key (a basket line, a till transaction, a
customer, a customer-day, an order), mines the frequent itemsets with
FP-growth, and returns single-consequent rules with
``antecedent, consequent, freq_union, confidence, support, lift``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecart.operators import itemsets as fim
from grovecart.operators import rules as rr
from grovecart.session import lines_table, bounded_broadcast, memo, new_output_dir, table, table_version
from grovecart.sources.text import read_baskets as read_baskets_from_lines


def _rules(baskets: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    _, rules = fim.mine_rules(baskets, min_support, min_confidence)
    return rules


def write_mining_tables(
    mined: fim.MinedItemsets,
    rules: DataFrame,
    itemsets_path: str,
    rules_path: str,
    mode: str = "overwrite",
) -> DataFrame:
    """Write the itemsets and rules tables and return the rules read back."""
    mined.itemsets.write.mode(mode).parquet(itemsets_path)
    rules.write.mode(mode).parquet(rules_path)
    return rules.sparkSession.read.parquet(rules_path)


# ---------------------------------------------------------------- basket lines


def read_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The basket lines as item sets: ``line_id, items``."""
    return read_baskets_from_lines(lines_table(spark, tables_dir, "basket_text"))


def mined_basket_lines(
    spark: SparkSession, tables_dir: str, min_support: float, num_partitions: int | None = None
) -> fim.MinedItemsets:
    """Frequent itemsets of the basket_text lines, mined once for each version of the table."""

    def build():
        baskets = read_baskets_from_lines(lines_table(spark, tables_dir, "basket_text"))
        return fim.frequent_itemsets(baskets, min_support, num_partitions)

    version = table_version(spark, tables_dir, "basket_text")
    return memo(spark, ("basket_text", tables_dir, version, min_support, num_partitions), build)


def frequent_itemsets(
    spark: SparkSession, tables_dir: str, min_support: float = 0.005, num_partitions: int | None = None
) -> DataFrame:
    """Every frequent itemset of the basket lines, with its count, mined in ``num_partitions`` parts."""
    return mined_basket_lines(spark, tables_dir, min_support, num_partitions).itemsets


def association_rules(
    spark: SparkSession, tables_dir: str, min_support: float = 0.005, min_confidence: float = 0.6
) -> DataFrame:
    """Library-generated rules of the basket lines."""
    return fim.association_rules(mined_basket_lines(spark, tables_dir, min_support), min_confidence)


def rule_candidates(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """Leave-one-out rule candidates of the frequent basket-line itemsets."""
    return rr.rule_candidates(mined_basket_lines(spark, tables_dir, min_support).itemsets)


def antecedent_support(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """Itemset counts keyed by sorted item list, ready to join to antecedents."""
    return rr.antecedent_support(mined_basket_lines(spark, tables_dir, min_support).itemsets)


def join_rule_support(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """Rule candidates joined to their antecedent counts."""
    sets = mined_basket_lines(spark, tables_dir, min_support).itemsets
    return rr.join_rule_support(rr.rule_candidates(sets), rr.antecedent_support(sets))


def rule_confidence(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """Every joined candidate scored with its confidence."""
    return rr.rule_confidence(join_rule_support(spark, tables_dir, min_support)).select(
        "antecedent", "consequent", "confidence"
    )


def confident_rules(
    spark: SparkSession, tables_dir: str, min_support: float = 0.01, min_confidence: float = 0.3
) -> DataFrame:
    """Scored rules at or above the confidence threshold."""
    return rr.confident_rules(rule_confidence(spark, tables_dir, min_support), min_confidence)


def rule_stage_counts(
    spark: SparkSession, tables_dir: str, min_support: float = 0.01, min_confidence: float = 0.3
) -> DataFrame:
    """Row counts at each stage of the hand-built rule route."""
    sets = mined_basket_lines(spark, tables_dir, min_support).itemsets
    return rr.rule_stage_counts(sets, min_confidence)


def rule_route_agreement(
    spark: SparkSession, tables_dir: str, min_support: float = 0.01, min_confidence: float = 0.3
) -> DataFrame:
    """Rules on which the library route and the hand-built route disagree (none expected)."""
    mined = mined_basket_lines(spark, tables_dir, min_support)
    library = fim.association_rules(mined, min_confidence)
    joined = rr.rules_by_join(mined.itemsets, min_confidence)
    return rr.rule_route_agreement(library, joined)


def basket_file_rules(
    spark: SparkSession,
    tables_dir: str,
    itemsets_path: str | None = None,
    rules_path: str | None = None,
    mode: str = "overwrite",
    min_support: float = 0.01,
    min_confidence: float = 0.3,
) -> DataFrame:
    """Read basket lines, mine itemsets and rules, and write both as tables."""
    out = new_output_dir(spark, "basket-file-rules")
    mined = mined_basket_lines(spark, tables_dir, min_support)
    rules = fim.association_rules(mined, min_confidence)
    return write_mining_tables(
        mined, rules, itemsets_path or f"{out}/itemsets", rules_path or f"{out}/rules", mode
    )


def basket_rules_by_join(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = 0.01,
    min_confidence: float = 0.3,
    check: bool = True,
) -> DataFrame:
    """The hand-built rules of the basket lines, checked against the library route.

    With ``check`` the stage counts must obey their laws (candidates equal scored
    rules, kept rules at most scored) and the two routes must agree; a violation
    raises instead of returning wrong rules.
    """
    mined = mined_basket_lines(spark, tables_dir, min_support)
    kept = rr.rules_by_join(mined.itemsets, min_confidence)
    if check:
        counts = rr.rule_stage_counts(mined.itemsets, min_confidence).first()
        if counts.candidates != counts.scored_rules or counts.kept_rules > counts.scored_rules:
            raise RuntimeError(f"rule stage counts break their laws: {counts.asDict()}")
        library = fim.association_rules(mined, min_confidence)
        bad = rr.rule_route_agreement(library, kept).limit(5).collect()
        if bad:
            raise RuntimeError(f"library and hand-built rules disagree, e.g. {bad}")
    return kept.select("antecedent", "consequent", "freq_union", "freq_antecedent", "confidence")


# ---------------------------------------------------------------- orders, events and order lines


def order_priority_rules(
    spark: SparkSession, tables_dir: str, min_support: float = 0.3, min_confidence: float = 0.6
) -> DataFrame:
    """Which order priorities go together for a customer (one basket per customer)."""
    orders = table(spark, tables_dir, "orders").where(F.col("o_custkey").isNotNull())
    baskets = fim.baskets_from_rows(orders, ["o_custkey"], "o_orderpriority")
    return _rules(baskets, min_support, min_confidence)


def event_type_rules(
    spark: SparkSession, tables_dir: str, min_support: float = 0.02, min_confidence: float = 0.3
) -> DataFrame:
    """Which event types a user produces on the same calendar day."""
    events = table(spark, tables_dir, "events").where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    )
    events = events.withColumn("day", F.to_date("ts"))
    baskets = fim.baskets_from_rows(events, ["user_id", "day"], "event_type")
    return _rules(baskets, min_support, min_confidence)


def _order_part_baskets(spark: SparkSession, tables_dir: str, attribute: str) -> DataFrame:
    lines = table(spark, tables_dir, "lineitem").select("l_orderkey", "l_partkey")
    parts = bounded_broadcast(
        table(spark, tables_dir, "part").select(F.col("p_partkey"), F.col(attribute).alias("attr"))
    )
    joined = lines.join(parts, lines["l_partkey"] == parts["p_partkey"], "inner")
    return fim.baskets_from_rows(joined, ["l_orderkey"], "attr")


def part_brand_rules(
    spark: SparkSession, tables_dir: str, min_support: float = 0.01, min_confidence: float = 0.1
) -> DataFrame:
    """Which part brands are ordered together (one basket per order)."""
    return _rules(_order_part_baskets(spark, tables_dir, "p_brand"), min_support, min_confidence)


def part_type_rules(
    spark: SparkSession, tables_dir: str, min_support: float = 0.05, min_confidence: float = 0.5
) -> DataFrame:
    """Which part types are ordered together (one basket per order)."""
    return _rules(_order_part_baskets(spark, tables_dir, "p_type"), min_support, min_confidence)


# ---------------------------------------------------------------- till scans


def till_baskets(purchases: DataFrame) -> DataFrame:
    """One basket of distinct item codes per till transaction."""
    return fim.baskets_from_rows(purchases, ["basket_id"], "item_code")


def purchase_item_rules(
    spark: SparkSession,
    tables_dir: str,
    itemsets_path: str | None = None,
    rules_path: str | None = None,
    mode: str = "overwrite",
    min_support: float = 0.005,
    min_confidence: float = 0.2,
) -> DataFrame:
    """Item rules over all till baskets; writes the itemsets and rules tables."""
    purchases = table(spark, tables_dir, "purchases")
    mined, rules = fim.mine_rules(till_baskets(purchases), min_support, min_confidence)
    out = new_output_dir(spark, "purchase-item-rules")
    return write_mining_tables(
        mined, rules, itemsets_path or f"{out}/itemsets", rules_path or f"{out}/rules", mode
    )


def _catalogue_baskets(spark: SparkSession, tables_dir: str, attribute: str) -> DataFrame:
    scans = table(spark, tables_dir, "purchases").select("basket_id", "item_code")
    catalogue = bounded_broadcast(
        table(spark, tables_dir, "products").select("item_code", F.col(attribute).alias("attr"))
    )
    # A left join keeps baskets whose items are all unknown: they count toward N.
    joined = scans.join(catalogue, "item_code", "left")
    return fim.baskets_from_rows(joined, ["basket_id"], "attr")


def department_basket_rules(
    spark: SparkSession, tables_dir: str, min_support: float = 0.05, min_confidence: float = 0.5
) -> DataFrame:
    """Rules between departments bought together in one till basket."""
    return _rules(_catalogue_baskets(spark, tables_dir, "department"), min_support, min_confidence)


def brand_basket_rules(
    spark: SparkSession, tables_dir: str, min_support: float = 0.02, min_confidence: float = 0.3
) -> DataFrame:
    """Rules between brands bought together in one till basket."""
    return _rules(_catalogue_baskets(spark, tables_dir, "brand"), min_support, min_confidence)


def customer_item_rules(
    spark: SparkSession, tables_dir: str, min_support: float = 0.2, min_confidence: float = 0.6
) -> DataFrame:
    """Items the same loyalty customer buys over the whole period."""
    scans = table(spark, tables_dir, "purchases").where(F.col("customer_id").isNotNull())
    # Customer groups are unbounded (a shared card is seen everywhere), so only
    # items that can be frequent enter the baskets.
    baskets = fim.baskets_of_frequent_items(scans, ["customer_id"], "item_code", min_support)
    return _rules(baskets, min_support, min_confidence)


def daily_customer_item_rules(
    spark: SparkSession, tables_dir: str, min_support: float = 0.01, min_confidence: float = 0.3
) -> DataFrame:
    """Items a loyalty customer buys within one calendar day of scanning."""
    scans = table(spark, tables_dir, "purchases").where(F.col("customer_id").isNotNull())
    scans = scans.withColumn("day", F.to_date("scanned_at"))
    baskets = fim.baskets_of_frequent_items(scans, ["customer_id", "day"], "item_code", min_support)
    return _rules(baskets, min_support, min_confidence)


# ---------------------------------------------------------------- reference SQL
#
# Each basket job is restated in DuckDB SQL: ``bk(bid)`` lists the baskets (N is
# its row count) and ``bi(bid, item)`` their distinct non-null items. Frequent
# itemsets grow level by level in a recursive CTE: a frequent sorted itemset is
# extended by a larger item of a basket that contains it, and the extensions
# are counted and filtered at ceil(min_support * N) in double precision.


def _mining_ctes(baskets: str, items: str, min_support: float) -> str:
    return f"""WITH RECURSIVE
bk AS ({baskets}),
bi AS ({items}),
n AS (SELECT count(*) AS n, ceil(CAST({min_support!r} AS DOUBLE) * count(*)) AS mc FROM bk),
f1 AS (SELECT item FROM bi GROUP BY item HAVING count(*) >= (SELECT mc FROM n)),
bf AS (SELECT bi.bid, bi.item FROM bi JOIN f1 USING (item)),
bb AS (SELECT bid, list(item) AS its FROM bf GROUP BY bid),
lv(k, items, freq) AS (
  SELECT 1, [item], count(*) FROM bf GROUP BY item HAVING count(*) >= (SELECT mc FROM n)
  UNION ALL
  SELECT max(k) + 1, list_append(items, nxt), count(*)
  FROM (
    SELECT lv.k, lv.items, e.item AS nxt
    FROM lv
    JOIN bb ON list_has_all(bb.its, lv.items)
    JOIN bf e ON e.bid = bb.bid AND e.item > lv.items[len(lv.items)]
  )
  GROUP BY items, nxt
  HAVING count(*) >= (SELECT mc FROM n)
),
sets AS (SELECT items, CAST(freq AS BIGINT) AS freq FROM lv),
cand AS (
  SELECT list_filter(items, lambda x: x <> item) AS antecedent, [item] AS consequent,
         freq AS freq_union
  FROM (SELECT items, freq, unnest(items) AS item FROM sets WHERE len(items) > 1)
),
scored AS (
  SELECT c.antecedent, c.consequent, c.freq_union, a.freq AS freq_antecedent,
         CAST(c.freq_union AS DOUBLE) / CAST(a.freq AS DOUBLE) AS confidence
  FROM cand c JOIN sets a ON a.items = c.antecedent
)"""


def _itemsets_sql(baskets: str, items: str, min_support: float) -> str:
    return _mining_ctes(baskets, items, min_support) + "\nSELECT items, freq FROM sets"


def rules_sql(baskets: str, items: str, min_support: float, min_confidence: float) -> str:
    return _mining_ctes(baskets, items, min_support) + f"""
SELECT r.antecedent, r.consequent, r.freq_union, r.confidence,
       CAST(r.freq_union AS DOUBLE) / CAST((SELECT n FROM n) AS DOUBLE) AS support,
       r.confidence * CAST((SELECT n FROM n) AS DOUBLE) / CAST(y.freq AS DOUBLE) AS lift
FROM scored r JOIN sets y ON y.items = r.consequent
WHERE r.confidence >= {min_confidence!r}"""


_LINES_BK = "SELECT line_id AS bid FROM basket_text WHERE line IS NOT NULL"
_LINES_BI = (
    "SELECT DISTINCT line_id AS bid, item FROM (SELECT line_id, "
    "unnest(string_split(line, ' ')) AS item FROM basket_text WHERE line IS NOT NULL) "
    "WHERE item <> ''"
)


def _pairs(source: str, key: str, item: str, where: str = "TRUE") -> tuple[str, str]:
    baskets = f"SELECT DISTINCT {key} AS bid FROM {source} WHERE {where}"
    items = f"SELECT DISTINCT {key} AS bid, {item} AS item FROM {source} WHERE {where} AND {item} IS NOT NULL"
    return baskets, items


_ORDERS = _pairs("orders", "o_custkey", "o_orderpriority", "o_custkey IS NOT NULL")
_EVENTS = _pairs(
    "events",
    "CAST(user_id AS VARCHAR) || '|' || CAST(CAST(ts AS DATE) AS VARCHAR)",
    "event_type",
    "user_id IS NOT NULL AND ts IS NOT NULL",
)
_PART_JOIN = "(SELECT l_orderkey, p_brand, p_type FROM lineitem JOIN part ON l_partkey = p_partkey)"
_PART_BRAND = _pairs(_PART_JOIN, "l_orderkey", "p_brand")
_PART_TYPE = _pairs(_PART_JOIN, "l_orderkey", "p_type")
_TILL = _pairs("purchases", "basket_id", "item_code")
_CATALOGUE = "(SELECT p.basket_id, c.department, c.brand FROM purchases p LEFT JOIN products c USING (item_code))"
_DEPARTMENT = _pairs(_CATALOGUE, "basket_id", "department")
_BRAND = _pairs(_CATALOGUE, "basket_id", "brand")
_CUSTOMER = _pairs("purchases", "customer_id", "item_code", "customer_id IS NOT NULL")
_CUSTOMER_DAY = _pairs(
    "purchases",
    "CAST(customer_id AS VARCHAR) || '|' || CAST(CAST(scanned_at AS DATE) AS VARCHAR)",
    "item_code",
    "customer_id IS NOT NULL",
)

ORDER_PRIORITY_RULES_SQL = rules_sql(*_ORDERS, 0.3, 0.6)
EVENT_TYPE_RULES_SQL = rules_sql(*_EVENTS, 0.02, 0.3)
PART_BRAND_RULES_SQL = rules_sql(*_PART_BRAND, 0.01, 0.1)
PART_TYPE_RULES_SQL = rules_sql(*_PART_TYPE, 0.05, 0.5)
PURCHASE_ITEM_RULES_SQL = rules_sql(*_TILL, 0.005, 0.2)
DEPARTMENT_BASKET_RULES_SQL = rules_sql(*_DEPARTMENT, 0.05, 0.5)
BRAND_BASKET_RULES_SQL = rules_sql(*_BRAND, 0.02, 0.3)
CUSTOMER_ITEM_RULES_SQL = rules_sql(*_CUSTOMER, 0.2, 0.6)
DAILY_CUSTOMER_ITEM_RULES_SQL = rules_sql(*_CUSTOMER_DAY, 0.01, 0.3)

READ_BASKETS_SQL = (
    "SELECT line_id, list_sort(list_distinct(list_filter(string_split(line, ' '), "
    "lambda x: x <> ''))) AS items FROM basket_text WHERE line IS NOT NULL"
)
BASKET_LINE_ITEMSETS_SQL = _itemsets_sql(_LINES_BK, _LINES_BI, 0.005)
BASKET_LINE_RULES_SQL = rules_sql(_LINES_BK, _LINES_BI, 0.005, 0.6)
BASKET_LINE_CANDIDATES_SQL = (
    _mining_ctes(_LINES_BK, _LINES_BI, 0.01) + "\nSELECT antecedent, consequent, freq_union FROM cand"
)
BASKET_LINE_ANTECEDENTS_SQL = (
    _mining_ctes(_LINES_BK, _LINES_BI, 0.01)
    + "\nSELECT items AS antecedent, freq AS freq_antecedent FROM sets"
)
BASKET_LINE_JOINED_SQL = (
    _mining_ctes(_LINES_BK, _LINES_BI, 0.01)
    + "\nSELECT antecedent, consequent, freq_union, freq_antecedent FROM scored"
)
BASKET_LINE_CONFIDENCE_SQL = (
    _mining_ctes(_LINES_BK, _LINES_BI, 0.01) + "\nSELECT antecedent, consequent, confidence FROM scored"
)
BASKET_LINE_CONFIDENT_SQL = (
    _mining_ctes(_LINES_BK, _LINES_BI, 0.01)
    + "\nSELECT antecedent, consequent, confidence FROM scored WHERE confidence >= 0.3"
)
BASKET_LINE_STAGE_COUNTS_SQL = _mining_ctes(_LINES_BK, _LINES_BI, 0.01) + """
SELECT (SELECT count(*) FROM cand) AS candidates, (SELECT count(*) FROM sets) AS itemsets,
       (SELECT count(*) FROM scored) AS scored_rules,
       (SELECT count(*) FROM scored WHERE confidence >= 0.3) AS kept_rules"""
BASKET_FILE_RULES_SQL = rules_sql(_LINES_BK, _LINES_BI, 0.01, 0.3)
BASKET_RULES_BY_JOIN_SQL = (
    _mining_ctes(_LINES_BK, _LINES_BI, 0.01)
    + "\nSELECT antecedent, consequent, freq_union, freq_antecedent, confidence FROM scored "
    "WHERE confidence >= 0.3"
)

REFERENCE_SQL = {
    "order_priority_rules": ORDER_PRIORITY_RULES_SQL,
    "event_type_rules": EVENT_TYPE_RULES_SQL,
    "part_brand_rules": PART_BRAND_RULES_SQL,
    "part_type_rules": PART_TYPE_RULES_SQL,
    "purchase_item_rules": PURCHASE_ITEM_RULES_SQL,
    "department_basket_rules": DEPARTMENT_BASKET_RULES_SQL,
    "brand_basket_rules": BRAND_BASKET_RULES_SQL,
    "customer_item_rules": CUSTOMER_ITEM_RULES_SQL,
    "daily_customer_item_rules": DAILY_CUSTOMER_ITEM_RULES_SQL,
    "read_baskets": READ_BASKETS_SQL,
    "frequent_itemsets": BASKET_LINE_ITEMSETS_SQL,
    "association_rules": BASKET_LINE_RULES_SQL,
    "rule_candidates": BASKET_LINE_CANDIDATES_SQL,
    "antecedent_support": BASKET_LINE_ANTECEDENTS_SQL,
    "join_rule_support": BASKET_LINE_JOINED_SQL,
    "rule_confidence": BASKET_LINE_CONFIDENCE_SQL,
    "confident_rules": BASKET_LINE_CONFIDENT_SQL,
    "rule_stage_counts": BASKET_LINE_STAGE_COUNTS_SQL,
    "basket_file_rules": BASKET_FILE_RULES_SQL,
    "basket_rules_by_join": BASKET_RULES_BY_JOIN_SQL,
}

"""Patterns beyond single baskets: sessions without a basket id, sequences over time, condensed itemsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecart.operators import itemsets as fim
from grovecart.operators.condensed import closed_itemsets
from grovecart.operators.sequences import frequent_sequences
from grovecart.operators.sessions import session_baskets
from grovecart.plans.census import census_data
from grovecart.session import new_output_dir, reliable, table


def event_session_baskets(
    spark: SparkSession,
    tables_dir: str,
    gap_hours: int = 8,
    rules_path: str | None = None,
    mode: str = "overwrite",
    min_support: float = 0.02,
    min_confidence: float = 0.3,
) -> DataFrame:
    """Each user's events as sessions, which a pause of over ``gap_hours`` ends.

    Rules between the event types of a session are written to ``rules_path``.
    """
    events = table(spark, tables_dir, "events").select("user_id", "ts", F.col("event_type").alias("item"))
    sessions = reliable(session_baskets(events, gap_hours * 3600), "sessions")
    _, rules = fim.mine_rules(sessions, min_support, min_confidence)
    rules.write.mode(mode).parquet(rules_path or f"{new_output_dir(spark, 'session-rules')}/rules")
    return sessions


def customer_purchase_sequences(spark: SparkSession, tables_dir: str, min_support: float = 0.05) -> DataFrame:
    """Which items loyalty customers buy on later days, as frequent sequences over their shopping days."""
    scans = table(spark, tables_dir, "purchases")
    day = F.col("scanned_at").cast("timestamp_ntz").cast("date")
    visits = scans.select(F.col("customer_id").alias("owner"), day.alias("day"), F.col("item_code").alias("item"))
    return frequent_sequences(visits, min_support)


def census_closed_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.05) -> DataFrame:
    """Which category values, the class included, go together in census rows, without redundant sets.

    An item is a column's number from 0, an underscore and the value as it stands.
    """
    cells = census_data(spark, tables_dir).cells
    token = F.concat_ws("_", F.col("col_idx").cast("string"), "value")
    mined = fim.frequent_itemsets(fim.baskets_from_rows(cells, ["line_id"], token), min_support)
    return closed_itemsets(reliable(mined.itemsets, "census-itemsets"))


# ---------------------------------------------------------------- reference SQL

EVENT_SESSION_BASKETS_SQL = """
WITH e AS (
  SELECT user_id, ts, event_type, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS before
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
s AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR ts - before > INTERVAL 8 HOUR)
    OVER (PARTITION BY user_id ORDER BY ts) AS session
  FROM e
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end,
       coalesce(list_sort(list(DISTINCT event_type) FILTER (WHERE event_type IS NOT NULL)), []) AS items
FROM s GROUP BY user_id, session"""

REFERENCE_SQL = {"event_session_baskets": EVENT_SESSION_BASKETS_SQL}

"""Sessions of users whose events carry no session or basket id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_baskets(events: DataFrame, gap_seconds: int) -> DataFrame:
    """One row for each session of ``events`` (``user_id, ts, item``): its first and last time and distinct items.

    An event more than ``gap_seconds`` after the user's previous one, by the clock, starts a session. Events without a
    user or a time are left out; one without an item belongs to its session but adds nothing to ``items``.

    Events of a day that fall into the same ``gap_seconds`` can't be parted, so each such piece is
    summed up first. A user then has few rows to put in order, however many events they produce.
    """
    known = events.withColumn("ts", F.col("ts").cast("timestamp_ntz")).where("user_id IS NOT NULL AND ts IS NOT NULL")
    piece = F.struct(F.to_date("ts"), F.floor((F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")) / gap_seconds))
    pieces = known.groupBy("user_id", piece.alias("piece")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.collect_set("item").alias("items")
    )
    in_order = Window.partitionBy("user_id").orderBy("piece")
    pause = F.col("first") - F.lag("last").over(in_order)
    starts = F.coalesce(pause > F.make_dt_interval(secs=F.lit(gap_seconds)), F.lit(True)).cast("int")
    numbered = pieces.withColumn("starts", starts).withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    ).drop("session")

"""Frequent sequences: which sets of items follow each other over time, with Spark ML's PrefixSpan."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grovecart.session import bounded_broadcast, reliable

#: The longest pattern that the miner can be asked for.
ANY_LENGTH = 2**31 - 1


def frequent_sequences(visits: DataFrame, min_support: float) -> DataFrame:
    """``sequence, freq``: sequences of item sets that at least ``ceil(min_support * n)`` of ``n`` owners have.

    ``visits`` has ``owner, day, item``; rows may repeat, and rows without an owner are left out. An
    owner has a sequence if its sets are, in order, subsets of what the owner has on ever later days.

    Items of too few owners can't be in any frequent sequence and are dropped before histories are
    gathered. So an owner that stands for many people has no more in a day than the frequent items.
    """
    rows = reliable(visits.where("owner IS NOT NULL").distinct(), "visits")
    owners = reliable(rows.select("owner").distinct(), "owners")
    need = math.ceil(min_support * owners.count())
    wide = rows.where("item IS NOT NULL AND day IS NOT NULL").select("owner", "item").distinct()
    frequent = wide.groupBy("item").count().where(F.col("count") >= need).select("item")
    kept = rows.where("day IS NOT NULL").join(bounded_broadcast(frequent), "item", "left_semi")
    days = kept.groupBy("owner", "day").agg(F.array_sort(F.collect_set("item")).alias("items"))
    in_order = F.array_sort(F.collect_list(F.struct("day", "items")))
    histories = days.groupBy("owner").agg(F.transform(in_order, lambda d: d["items"]).alias("sequence"))
    # Owners without a frequent item count too.
    sequence = F.coalesce("sequence", F.array().cast("array<array<string>>")).alias("sequence")
    histories = reliable(owners.join(histories, "owner", "left").select(sequence), "histories")
    found = PrefixSpan(minSupport=min_support, maxPatternLength=ANY_LENGTH).findFrequentSequentialPatterns(histories)
    return found.select(F.transform("sequence", lambda items: F.array_sort(items)).alias("sequence"), F.col("freq").cast("bigint").alias("freq"))

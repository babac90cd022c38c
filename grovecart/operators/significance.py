"""Which rules are more than chance: exact tests, and control of false discoveries over all of them."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grovecart.session import reliable

#: Smaller probabilities count as 0.
SMALLEST = 1e-300


def _stirling_error(n: float) -> float:
    """log(n!) less Stirling's formula for it."""
    if n <= 15:
        return math.lgamma(n + 1) - (n + 0.5) * math.log(n) + n - 0.5 * math.log(2 * math.pi) if n else 0.0
    return (1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * n * n)) / (n * n)) / (n * n)) / n


def _deviance(x: float, mean: float) -> float:
    """x log(x / mean) + mean - x, without loss of digits where both are close."""
    d = (x - mean) / (x + mean)
    if abs(d) >= 0.1:
        return x * math.log(x / mean) + mean - x
    total, term, k = (x - mean) * d, 2 * x * d, 1
    while True:
        term *= d * d
        after = total + term / (2 * k + 1)
        if after == total:
            return total
        total, k = after, k + 1


def _log_binomial(x: int, n: int, p: float, q: float) -> float:
    """log of the probability of ``x`` successes in ``n`` trials."""
    if x in (0, n):
        one, other = (q, p) if x == 0 else (p, q)
        return n * (math.log1p(-other) if other < 0.5 else math.log(one)) if n else 0.0
    error = _stirling_error(n) - _stirling_error(x) - _stirling_error(n - x)
    return error - _deviance(x, n * p) - _deviance(n - x, n * q) + 0.5 * math.log(n / (2 * math.pi * x * (n - x)))


def chance_of_overlap(total: int, marked: int, drawn: int, found: int) -> float:
    """The probability that ``drawn`` of ``total`` rows, without replacement, include ``found`` or more of ``marked``."""
    least, most = max(0, marked + drawn - total), min(marked, drawn)
    if found <= least:
        return 1.0
    if found > most:
        return 0.0
    # Sum away from the mode, where terms only fall; below it, the rest of the probability.
    upper = found > (drawn + 1) * (marked + 1) / (total + 2)
    start = found if upper else found - 1
    p, q = drawn / total, (total - drawn) / total
    first = _log_binomial(start, marked, p, q) + _log_binomial(drawn - start, total - marked, p, q) - _log_binomial(drawn, total, p, q)
    sum_, factor, k = 1.0, 1.0, start
    while k != (most if upper else least):
        steps = np.arange(k, min(k + 1000, most), dtype=float) if upper else np.arange(k, max(k - 1000, least), -1, dtype=float)
        if upper:
            ratios = (marked - steps) * (drawn - steps) / ((steps + 1) * (total - marked - drawn + steps + 1))
        else:
            ratios = steps * (total - marked - drawn + steps) / ((marked - steps + 1) * (drawn - steps + 1))
        terms = factor * np.cumprod(ratios)
        sum_, factor, k = sum_ + terms.sum(), terms[-1], k + len(steps) * (1 if upper else -1)
        if factor < 1e-18 * sum_:
            break
    logged = first + math.log(sum_)
    value = math.exp(logged) if logged > math.log(SMALLEST) else 0.0
    return min(1.0, value) if upper else max(0.0, 1.0 - value)


def with_p_value(outcomes: DataFrame) -> DataFrame:
    """Add ``p_value`` to rows with ``total, marked, drawn, found`` (see :func:`chance_of_overlap`)."""

    @F.pandas_udf("double")
    def chance(total: pd.Series, marked: pd.Series, drawn: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([chance_of_overlap(*map(int, row)) for row in zip(total, marked, drawn, found)], dtype=float)

    return outcomes.withColumn("p_value", chance("total", "marked", "drawn", "found"))


def with_q_value(tests: DataFrame) -> DataFrame:
    """Add ``q_value``, the Benjamini-Hochberg adjustment of ``p_value`` over all rows.

    That is the smallest ``min(1, m * p / r)`` among the p-values ``p`` not below the row's own, where ``r`` of
    all ``m`` rows have a p-value up to ``p``. Ranks over all rows come from ranks in sorted shares, so the
    rows are never in one task.
    """
    values = tests.groupBy("p_value").agg(F.count("*").alias("n"))
    shares = reliable(values.repartitionByRange("p_value").withColumn("share", F.spark_partition_id()), "p-values")
    own = Window.partitionBy("share").orderBy("p_value")
    over_shares = Window.orderBy("share")  # one row for each share
    before = shares.groupBy("share").agg(F.sum("n").alias("held"))
    before = before.select("share", (F.sum("held").over(over_shares) - F.col("held")).alias("before"), F.sum("held").over(Window.partitionBy()).alias("m"))
    rank = F.sum("n").over(own) + F.col("before")
    ratios = shares.join(F.broadcast(before), "share").withColumn("ratio", F.least(F.lit(1.0), F.col("m") * F.col("p_value") / rank))
    ratios = reliable(ratios.select("share", "p_value", "ratio"), "p-ratios")
    later = ratios.groupBy("share").agg(F.min("ratio").alias("least"))
    later = later.select("share", F.min("least").over(over_shares.rowsBetween(1, Window.unboundedFollowing)).alias("later"))
    least = F.min("ratio").over(own.rowsBetween(0, Window.unboundedFollowing))
    adjusted = ratios.join(F.broadcast(later), "share").select("p_value", F.least(least, F.coalesce("later", F.lit(1.0))).alias("q_value"))
    return tests.join(adjusted, "p_value")

"""Splitting rows into training and test sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grovecart.functions.split import is_train_row


def train_test_split(
    df: DataFrame,
    weights: tuple[float, float] = (0.7, 0.3),
    seed: int = 42,
    key: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into disjoint training and test sets of about ``weights``.

    With ``key`` the split is a seeded hash of that column, so it does not depend
    on partitioning or row order and the same key always lands on the same side.
    Without a key it is ``randomSplit``, whose result changes with the
    partitioning; use a key wherever the split must be reproducible.
    """
    if key is None:
        train, test = df.randomSplit(list(weights), seed)
        return train, test
    percent = round(100 * weights[0] / (weights[0] + weights[1]))
    flag = is_train_row(F.col(key), seed, percent)
    return df.where(flag), df.where(~flag)

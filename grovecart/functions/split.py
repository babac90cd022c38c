"""Seeded key-hash split, independent of partitioning and row order.

A row's bucket is the first 8 hex digits of ``md5('<seed>:<key>')`` read as an
unsigned 32-bit integer, modulo 100. Rows in buckets below the training share go
to training. The rest of the number deals rows over folds, independent of the split.
Unlike ``randomSplit``, the assignment depends only on the key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash(key: Column, seed: int) -> Column:
    """The key's hash in 0..2**32-1."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_bucket(key: Column, seed: int = 42) -> Column:
    """The key's bucket in 0..99."""
    return (key_hash(key, seed) % 100).cast("int")


def hash_fold(key: Column, folds: int, seed: int = 42) -> Column:
    """The key's fold in 0..folds-1."""
    return (F.floor(key_hash(key, seed) / 100) % folds).cast("int")


def is_train_row(key: Column, seed: int = 42, train_percent: int = 70) -> Column:
    """True for training rows (about ``train_percent`` percent of keys)."""
    return hash_bucket(key, seed) < F.lit(train_percent)

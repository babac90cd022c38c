"""Bounded samples of labelled documents to fit classifiers on, and their folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARES = 256


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold from 0 to ``folds - 1``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def sample_labelled(docs: DataFrame, labels: DataFrame, per_label: int, max_chars: int) -> DataFrame:
    """Texts and labels of at most ``per_label`` documents for each label value.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are left
    out. Documents are taken in the order of a hash of their id, so the choice does
    not depend on partitions. Only ids are ranked: first in each task, then in
    ``SHARES`` parts of a label value, then over it, so none is gathered whole. Texts over ``max_chars`` characters
    are not learned from; that and ``per_label`` bound what reaches the trainer.
    """
    ranked = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select(
        "doc_id", "label", F.xxhash64("doc_id").alias("turn"), F.pmod(F.hash("doc_id"), F.lit(SHARES)).alias("share")
    )
    for keys in (["label", "share"], ["label"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("turn", "doc_id"))
        ranked = ranked.withColumn("place", place).where(F.col("place") <= per_label).drop("place")
    chosen = ranked.groupBy("doc_id").agg(F.max("label").alias("label"))
    texts = docs.select("doc_id", "text").where((F.length("text") <= max_chars) & (F.length("text") > 0))
    # At most per_label rows for each label value, so this side is always small.
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")

"""Token totals by source, language and tokenizer, kept up to date by changes alone.

Each batch of changes (documents added, deleted or counted anew) is reduced to signed
sums and appended to a ledger in shared storage. Totals are the sum of the ledger, so
no document is read twice. A batch has an id; committing it again changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecart.llm.textblocks import blocks
from grovecart.llm.tokens import encoder_for, tokenizer_path
from grovecart.session import new_output_dir, table

KEYS = ["source", "lang", "tokenizer"]


def without_mark_runs(text: str) -> Column:
    """The text with each run of three or more equal punctuation marks as a single one."""
    return F.regexp_replace(F.col(text).cast("string"), r"(\p{Punct})\1{2,}", "$1")


def with_token_counts(docs: DataFrame, tokenizer_file: str, revised: Column | None = None) -> DataFrame:
    """``doc_id``, ``source``, ``lang`` and ``tokens`` of every document.

    The count covers the whole text; a null or empty text has no tokens. With
    ``revised``, another version of the text, ``revised_tokens`` counts that one.
    """
    counts = {"text": "tokens"} | ({} if revised is None else {"revised": "revised_tokens"})
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # a fixed vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value)
        for batch in batches:
            found = []
            for text in counts:
                # Without the closing id of each text.
                sizes = [np.diff(encoder.encode(block, 0)[1], prepend=0) - 1 for block in blocks(batch[text])]
                found.append(pa.array(np.concatenate(sizes or [np.zeros(0, np.int64)]), pa.int64()))
            own = ["doc_id", "source", "lang"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in own), *found], [*own, *counts.values()])

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.col("source").cast("string"), F.col("lang").cast("string"), "text",
        *([] if revised is None else [revised.alias("revised")]),
    )
    schema = "doc_id bigint, source string, lang string, " + ", ".join(f"{c} bigint" for c in counts.values())
    return texts.mapInArrow(run, schema)


class TokenLedger:
    """Signed token sums of committed batches, under one folder of shared storage."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.sums, self.commits = f"{folder.rstrip('/')}/sums", f"{folder.rstrip('/')}/commits"

    def _read(self, path: str, schema: str) -> DataFrame:
        """The table at ``path``; empty as long as nothing was written there."""
        where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        there = where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(where)
        return self.spark.read.schema(schema).parquet(path) if there else self.spark.createDataFrame([], schema)

    def committed(self) -> DataFrame:
        """``batch_id`` and the one ``attempt`` that counts for it: the first by name."""
        marks = self._read(self.commits, "batch_id string, attempt string")
        return marks.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Add a batch unless it is there already; say whether it was added.

        ``changes`` has ``change`` (``insert``, ``delete`` or ``revise``), the keys,
        ``tokens``, and ``old_tokens`` for revised counts. A null count is taken as 0;
        null keys form groups of their own. Rows with another or no ``change`` fail the
        batch, which then leaves the totals as they were. An attempt that died before
        its mark was written is never read.
        """
        if self.committed().where(F.col("batch_id") == batch_id).count():
            return False
        attempt = uuid.uuid4().hex
        tokens, old = F.coalesce("tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
        unknown = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("null"))))
        kind = F.col("change")
        signed = changes.select(
            *KEYS,
            F.when(kind == "insert", 1).when(kind == "delete", -1).when(kind == "revise", 0).otherwise(unknown.cast("int")).alias("docs"),
            F.when(kind == "insert", tokens).when(kind == "delete", -tokens).otherwise(tokens - old).alias("tokens"),
        )
        sums = signed.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
        sums.withColumns({"batch_id": F.lit(batch_id), "attempt": F.lit(attempt)}).write.mode("append").parquet(self.sums)
        mark = self.spark.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"))
        mark.coalesce(1).write.mode("append").parquet(self.commits)
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens for each source, language and tokenizer that has any."""
        sums = self._read(
            self.sums, "source string, lang string, tokenizer string, docs bigint, tokens bigint, batch_id string, attempt string"
        )
        return (
            sums.join(self.committed(), ["batch_id", "attempt"])
            .groupBy(*KEYS)
            .agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
            .where("docs <> 0 OR tokens <> 0")
        )


def corpus_token_totals(
    spark: SparkSession, tables_dir: str, tokenizers: tuple[str, ...] = ("word_bpe_49k.json", "byte_bpe_50k.json")
) -> DataFrame:
    """Totals over all documents without runs of marks, less those that were labelled toxic afterwards.

    Counts are taken once for each tokenizer, a file in the folder TOKENIZER_DIR, and stored. The first batch adds every document, the second
    revises all counts for the shortened texts, and the third takes the toxic documents
    out again by their revised counts. The first is then delivered once more, which
    changes nothing.
    """
    folder = new_output_dir(spark, "tokens")
    docs = table(spark, tables_dir, "documents")
    for tokenizer in tokenizers:
        found = with_token_counts(docs, tokenizer_path(tokenizer), without_mark_runs("text"))
        found.withColumn("tokenizer", F.lit(tokenizer)).write.mode("append").parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    added = counts.withColumns({"change": F.lit("insert"), "old_tokens": F.lit(None).cast("bigint")})
    revised = counts.withColumns({"change": F.lit("revise"), "old_tokens": F.col("tokens"), "tokens": F.col("revised_tokens")})
    toxic = table(spark, tables_dir, "labels").where("toxic = 1").select("doc_id")
    ledger = TokenLedger(spark, folder)
    ledger.commit("added", added)
    ledger.commit("revised", revised)
    ledger.commit("withdrawn", revised.join(toxic, "doc_id", "left_semi").withColumn("change", F.lit("delete")))
    ledger.commit("added", added)
    return ledger.totals()

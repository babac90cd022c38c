"""From raw documents to packed training sequences, in stages that can be resumed.

Each stage reads the documents that its predecessor kept, as a table in shared
storage, and all but the last return the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecart.llm import contamination, language, near_duplicates, packing, repeated_passages
from grovecart.llm.tokens import tokenizer_path
from grovecart.session import is_written, new_output_dir, table


#: A text that takes this many bits a byte in every language is in none of them: plain bytes take as many.
NO_LANGUAGE_BITS = 8


def known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, languages: tuple[str, ...] | None = None
) -> DataFrame:
    """Keep documents in a language that the documents' own ``lang`` values teach, or only in ``languages``.

    Null texts and those without letters go, as do texts that fit no language: encoded data, or a
    script that no labelled document has. Without any ``lang`` value, all documents with letters stay.
    """
    costs = language.train(docs)
    if not costs:
        return docs.where(r"text RLIKE '\\p{L}'")
    # Under names of their own, so that columns of ``docs`` may have the names of the results.
    numbered = docs.select(F.struct("*").alias("doc"), "text")
    found = language.identify(numbered, costs).where(F.col("lang_bits") < NO_LANGUAGE_BITS)
    if languages:
        found = found.where(F.col("lang_pred").isin(*languages))
    return found.select("doc.*")


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs)


def repeated_passages_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every passage of 200 bytes or more that repeats; documents left empty go."""
    return repeated_passages.without_repeated_passages(docs)


def benchmark_free(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = contamination.find_passages(docs, table(spark, sf_dir, "benchmark"))
    return found.where(~contamination.contaminated()).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all remaining documents, in sequences of 2048."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_near_duplicates),
    ("repeated_passages", repeated_passages_removed),
    ("benchmark", benchmark_free),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces.

    Each stage is written under ``folder``. Stages that an earlier run with the same folder finished
    aren't run again.
    """
    docs = table(spark, sf_dir, "documents")
    folder = folder or new_output_dir(spark, "pipeline")
    for name, stage in STAGES:
        if not is_written(spark, f"{folder}/{name}"):
            stage(spark, docs, sf_dir).write.mode("overwrite").parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

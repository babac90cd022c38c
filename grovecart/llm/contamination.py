"""Benchmark passages in training documents, found through a positional word index.

The index holds where in which text a word stands. Only the rarest words of each
benchmark passage are looked up: a passage can start only where all of them stand at
their own distance from one start. Those few places are then compared word by word.
Where some of a passage's rarest words stand close together but not at their own distance, the text
around them is searched for the others: it may be the passage with words changed, added or left out.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grovecart.session import reliable, table

WINDOW_WORDS = 13
#: Rare words that must agree before a place is compared in full.
RARE_WORDS = 2
#: Words of a whole item that are looked up to find it changed. Two of them have to be left.
NEAR_WORDS = 4
#: How many words may have been added or left out between them.
SHIFTED_WORDS = 8
#: Benchmark words that are sent to every task; a larger benchmark is joined by shuffling.
BROADCAST_BYTES = 32 << 20
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """The words of a text with A-Z in lower case; none for a null."""
    lower = F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, SEPARATORS), "")


def text_key() -> list[Column]:
    """128 bits that stand for the text of a row; equal texts share them."""
    return [F.xxhash64("text").alias("k1"), F.xxhash64(F.lit(1), "text").alias("k2")]


def small(df: DataFrame) -> DataFrame:
    """Broadcast a table of benchmark words if it is small; else let Spark choose the join."""
    size = df.select(F.sum(F.length("term") + 64)).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def rare_words(items: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """``item``, ``at`` and ``term`` of the words to look up, the rarest in the documents.

    ``exact`` marks the rarest of each window, and ``near`` those of the whole item.
    """
    terms = reliable(items.select("item", F.size("words").alias("size"), F.posexplode("words").alias("at", "term")), "terms")
    found = docs.select(F.explode(words("text")).alias("term"))
    counts = found.join(small(terms.select("term").distinct()), "term", "left_semi").groupBy("term").count()
    counted = terms.join(counts, "term", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    first, last = F.greatest(F.col("at") - window + 1, F.lit(0)), F.least("at", F.greatest(F.col("size") - window, F.lit(0)))
    whole = counted.withColumn("place", F.row_number().over(Window.partitionBy("item").orderBy("count", "at")))
    return (
        whole.select("item", "at", "term", "count", (F.col("place") <= NEAR_WORDS).alias("near"), F.explode(F.sequence(first, last)).alias("start"))
        .withColumn("place", F.row_number().over(Window.partitionBy("item", "start").orderBy("count", "at")))
        .groupBy("item", "at", "term")
        .agg(F.min("place").alias("place"), F.max("near").alias("near"))
        .select("item", "at", "term", "near", (F.col("place") <= RARE_WORDS).alias("exact"))
        .where("near OR exact")
    )


def find_places(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """For each text key, the items and shifts at which rare words agree, or with ``near`` almost do.

    ``shift`` is the position in the text at which the item would start; it is
    negative where a text starts inside an item.
    """
    looked_up = reliable(rare_words(items, docs, window), "rare")
    postings = docs.select(*text_key(), F.posexplode(words("text")).alias("position", "term"))
    index = postings.join(small(looked_up.select("term").distinct()), "term", "left_semi")
    single = items.where(F.size("words") == 1).select("item", F.lit(True).alias("single"))
    shift = (F.col("position") - F.col("at")).alias("shift")
    met = reliable(index.join(small(looked_up), "term").select("k1", "k2", "item", "at", shift, "near", "exact"), "postings")
    exact = (
        met.where("exact")
        .groupBy("k1", "k2", "item", "shift")
        .agg(F.min("at").alias("low"), F.max("at").alias("high"))
        .join(single, "item", "left")
        .where("low < high OR single")
        .select("k1", "k2", "item", "shift", F.lit(False).alias("near"))
    )
    # Shifts up to SHIFTED_WORDS apart share one of two overlapping stretches.
    stretch = F.explode(F.array(F.floor(F.col("shift") / (2 * SHIFTED_WORDS)) * 2, F.floor(F.col("shift") / (2 * SHIFTED_WORDS) + 0.5) * 2 - 1))
    near = (
        met.where("near")
        .select("*", stretch.alias("stretch"))
        .groupBy("k1", "k2", "item", "stretch")
        .agg(F.min("at").alias("low"), F.max("at").alias("high"), F.min("shift").alias("shift"))
        .where("low < high")
        .select("k1", "k2", "item", "shift", F.lit(True).alias("near"))
    )
    return exact.union(near.distinct())


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once, also where lambda functions need it again and again."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, near_share: float = 0.8) -> DataFrame:
    """All columns of ``docs`` with ``n_words``, ``n_hit``, ``exact_items`` and ``near_items``.

    ``docs`` has ``text``; ``benchmark`` has ``item_id`` and ``text``. A window is
    ``window`` words in a row, or a whole shorter item. ``n_hit`` counts the words of
    a document inside any window of any item, and ``exact_items`` names the items
    with such a window, each once, in text order. ``near_items`` names the others
    of which at least ``near_share`` of the different words stand close together, in any order:
    within the item's length and ``SHIFTED_WORDS`` more on each side. One of their ``NEAR_WORDS``
    rarest words may be missing, or two.

    Null and empty texts have no words and no hits; so have all when the benchmark is
    empty. Items without an id are searched for and named ``null``. Repeated rows give
    repeated results. Existing columns with the names of the results are replaced.
    """
    items = reliable(
        benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), words("text").alias("words"))
        .where(F.size("words") > 0)
        .distinct()
        .withColumn("item", F.sha2(F.concat_ws(" ", "item_id", F.array_join("words", " ")), 256)),
        "items",
    )
    places = find_places(docs, items, window).join(items, "item")
    gathered = places.groupBy("k1", "k2").agg(F.collect_list(F.struct("item_id", "words", "shift", "near")).alias("_places"))
    # Places grow with the documents, so both are shuffled at every size.
    gathered = reliable(gathered, "places").hint("merge")

    results = ("n_words", "n_hit", "exact_items", "near_items")
    own = [F.col(f"`{c}`") for c in docs.columns if c not in results]
    keyed = docs.select(*own, *[k.alias(f"_{n}") for k, n in zip(text_key(), ("k1", "k2"))])
    gathered = gathered.withColumnsRenamed({"k1": "_k1", "k2": "_k2"})
    joined = keyed.join(gathered, ["_k1", "_k2"], "left").withColumn("_words", words("text"))

    def compare(place: Column) -> Column:
        """The positions inside whole windows of the item at a place."""
        size, item = F.size(place["words"]), place["words"]
        width = F.least(size, F.lit(window))
        there = F.transform(F.sequence(F.lit(0), size - 1), lambda k: F.get("_words", place["shift"] + k))
        same = F.zip_with(there, item, lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int"))

        def positions(starts: Column) -> Column:
            # Windows that follow each other add one word each.
            def added(k: Column, i: Column) -> Column:
                follows = (i > 0) & (F.get(starts, i - 1) == k - 1)
                last = place["shift"] + k + width - 1
                return F.sequence(F.when(follows, last).otherwise(place["shift"] + k), last)

            return F.flatten(F.transform(starts, added))

        whole = F.sequence(F.lit(0), size - width)
        starts = named(same, lambda same: F.filter(whole, lambda k: ~F.array_contains(F.slice(same, k + 1, width), 0)))
        return named(starts, positions)

    def close(place: Column) -> Column:
        """The share of an item's different words that stand around a place."""
        item = F.array_distinct(place["words"])
        start = F.greatest(place["shift"] - SHIFTED_WORDS, F.lit(0))
        around = F.slice("_words", start + 1, F.greatest(place["shift"] + F.size(place["words"]) + 2 * SHIFTED_WORDS - start, F.lit(0)))
        return F.size(F.array_intersect(item, around)) / F.size(item)

    def judge(place: Column) -> Column:
        none = F.array().cast("array<int>")
        return F.struct(
            place["item_id"].alias("item_id"),
            F.when(place["near"], none).otherwise(compare(place)).alias("hit"),
            F.when(place["near"], close(place)).otherwise(0.0).alias("share"),
        )

    compared = joined.withColumn("_found", F.transform(F.coalesce("_places", F.array().cast(gathered.schema["_places"].dataType)), judge))
    exact = F.filter("_found", lambda x: F.size(x["hit"]) > 0)
    near = F.filter("_found", lambda x: x["share"] >= near_share)
    names = F.array_sort(F.array_distinct(F.transform(exact, lambda x: x["item_id"])))
    found = F.struct(
        F.size("_words").cast("bigint").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.transform(exact, lambda x: x["hit"])))).cast("bigint").alias("n_hit"),
        names.alias("exact_items"),
        F.array_except(F.array_sort(F.array_distinct(F.transform(near, lambda x: x["item_id"]))), names).alias("near_items"),
    )
    # A generator, so that a filter on the results doesn't compute them once more for each use.
    return compared.select(*own, F.inline(F.array(found)))


def contaminated() -> Column:
    """Whether benchmark passages make up at least a twentieth of a document's words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document comes from the benchmark, and from how many of its items."""
    docs, benchmark = table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    return find_passages(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("exact_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("exact_items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        "near_items",
    )

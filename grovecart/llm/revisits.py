"""Web archive revisits, resolved to the response they stand for.

When a server answers that a page was not modified, the archive stores only a
revisit record. It stands for the latest earlier full response of the same page,
provided that their validators (entity tag, or else modification time) agree. The
revisit then takes over that response's headers, updated by those that a
not-modified answer may carry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a not-modified answer may update.
PERMITTED = ["cache-control", "content-location", "date", "etag", "expires", "vary"]
#: Query parameters that don't change a page.
TRACKING = r"(?:utm_[a-z]+|gclid|fbclid|ref)=[^&]*"


def canonical_url(url: Column) -> Column:
    """One form for the addresses of a page: no scheme, ``www.``, port, fragment, tracking or last slash."""
    host_and_path = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[Ww]{3}\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(host_and_path, r"^[^/?]*", 0)), r":(?:80|443)$", "")
    path = F.regexp_extract(host_and_path, r"^[^/?]*([^?]*)", 1)
    query = F.regexp_extract(host_and_path, r"\?(.*)$", 1)
    query = F.regexp_replace(F.regexp_replace(query, rf"(?:^|&){TRACKING}(?=&|$)", ""), "^&", "")
    return F.concat(host, F.regexp_replace(path, "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def resolve(records: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """One row for each revisit in ``records``, resolved where it can be.

    Records have ``record_id``, ``type`` (``response`` or ``revisit``), ``url``,
    ``captured_at``, ``status`` and ``headers`` (a map with lower-case names). A full
    response has status 200. The result has ``record_id``, ``url_key``,
    ``captured_at``, ``refers_to``, ``outcome`` and merged ``headers``:

    - ``resolved``: the validators agree. Entity tags are compared if the revisit has
      one, without their weak mark; else modification times.
    - ``changed``: they differ, or the response lacks the one that the revisit has.
    - ``unvalidated``: the revisit has no validator.
    - ``missing``: no earlier response, or a revisit without address or time.

    Only resolved rows have ``refers_to`` and merged headers; others keep their own.
    Of responses at the same time the one with the greater id counts; one at the very
    time of the revisit isn't earlier. Repeated rows give repeated results.

    A page captured without end doesn't fill one task: captures are matched within
    spans of ``bucket_seconds``, and only the last response of each span is handed on
    to the spans after it.
    """
    headers = F.coalesce("headers", F.create_map().cast("map<string,string>"))
    rows = records.where("type = 'revisit' OR (type = 'response' AND status = 200)").select(
        F.col("record_id"),
        (F.col("type") == "revisit").alias("revisit"),
        canonical_url(F.col("url")).alias("url_key"),
        F.col("captured_at").cast("timestamp").alias("captured_at"),
        headers.alias("headers"),
    )
    usable = F.col("url_key").isNotNull() & F.col("captured_at").isNotNull()
    span = F.floor(F.unix_timestamp("captured_at") / bucket_seconds)
    placed = rows.where(usable).withColumn("span", span)
    full = F.when(~F.col("revisit"), F.struct("captured_at", "record_id", "headers"))
    # At one instant revisits come first, so that they see only earlier responses.
    order = Window.partitionBy("url_key", "span").orderBy("captured_at", F.col("revisit").desc(), "record_id")
    near = F.last(full, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    here = placed.withColumn("near", near).where("revisit")
    last = (
        placed.where(~F.col("revisit"))
        .groupBy("url_key", "span")
        .agg(F.max_by(F.struct("captured_at", "record_id", "headers"), F.struct("captured_at", "record_id")).alias("last"))
    )
    spans = here.select("url_key", "span").distinct().join(last, ["url_key", "span"], "full_outer")
    before = Window.partitionBy("url_key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("url_key", "span", F.last("last", ignorenulls=True).over(before).alias("far"))
    found = here.join(carried, ["url_key", "span"], "left").withColumn("base", F.coalesce("near", "far"))
    found = found.unionByName(rows.where(~usable & F.col("revisit")), allowMissingColumns=True)

    def header(of: str, name: str) -> Column:
        return F.col(of)[name]

    def tag(of: str) -> Column:
        return F.regexp_replace(header(of, "etag"), "^W/", "")

    same = F.when(header("headers", "etag").isNotNull(), tag("headers") == tag("base.headers")).otherwise(
        header("headers", "last-modified") == header("base.headers", "last-modified")
    )
    outcome = (
        F.when(F.col("base").isNull(), "missing")
        .when(header("headers", "etag").isNull() & header("headers", "last-modified").isNull(), "unvalidated")
        .when(same, "resolved")
        .otherwise("changed")
    )
    updates = F.map_filter("headers", lambda name, value: name.isin(PERMITTED) & value.isNotNull())
    kept = F.map_filter("base.headers", lambda name, _: ~F.array_contains(F.map_keys(updates), name))
    good = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id",
        "url_key",
        "captured_at",
        F.when(good, F.col("base.record_id")).alias("refers_to"),
        "outcome",
        F.when(good, F.map_concat(kept, updates)).otherwise(F.col("headers")).alias("headers"),
    )

"""Web captures that say "not modified", resolved to the response they refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a "not modified" answer may renew; all others, such as the
# length and type of the content, stay those of the full response.
RENEWED_HEADERS = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary", "warning")
# Captures of one address are ordered within spans of this many seconds and
# then across them, so a frequently captured address is many tasks' work.
SPAN_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """One spelling per address: lower-case scheme and host, no 'www.', default port, fragment or final slash.

    http and https are the same address, and query arguments are sorted.
    """
    url = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r":(80|443)$", ""), r"^www\d*\.", "")
    path = F.regexp_replace(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(url, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per record, with the full response that it stands for.

    ``records`` has ``record_id``, ``url``, ``captured_at`` (timestamp), ``kind``
    ('response' or 'revisit'), ``headers`` (a map) and ``digest`` of the
    payload; other columns are not read. Returns ``record_id``, ``address``,
    ``kind``, ``response_id``, ``status`` and ``headers``.

    A revisit belongs to the latest earlier full response of its address. The
    status is 'resolved' if a validator agrees (ETag, else Last-Modified, else
    the digest), 'changed' if it differs, 'unchecked' if both records share
    none, and 'missing' without an earlier response. Only resolved and
    unchecked ones get the response's headers, renewed by their own permitted
    ones; others keep their own. Full responses stand for themselves. Records
    without a URL or time are 'missing'; equal times are ordered by id, and
    repeated rows give repeated results.
    """
    lower = F.map_from_entries(
        F.transform(
            F.array_distinct(F.transform(F.map_keys("headers"), F.lower)),
            lambda name: F.struct(name, F.element_at(F.map_values(F.map_filter("headers", lambda k, v: F.lower(k) == name)), 1)),
        )
    )
    read = records.select(
        F.col("record_id").cast("long"),
        canonical_url(F.col("url").cast("string")).alias("address"),
        F.col("captured_at").cast("timestamp").alias("captured_at"),
        F.col("kind").cast("string").alias("kind"),
        F.coalesce(lower, F.create_map().cast("map<string,string>")).alias("headers"),
        F.col("digest").cast("string").alias("digest"),
    )
    full = (F.col("kind") == "response") & F.col("address").isNotNull() & F.col("captured_at").isNotNull()
    response = F.when(full, F.struct("captured_at", "record_id", "headers", "digest"))
    # Rows without an address or time match nothing; they are spread by their id.
    span = F.coalesce(F.floor(F.unix_timestamp("captured_at") / SPAN_SECONDS), F.col("record_id"), F.lit(0))
    read = read.withColumn("response", response).withColumn("span", span)
    key = F.coalesce("address", F.lit(""))
    read = read.withColumn("address_key", key)

    within = Window.partitionBy("address_key", "span").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("address_key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    # Maps cannot be compared, so the latest response of a span is found by its time and id.
    spans = (
        read.where("response is not null")
        .groupBy("address_key", "span")
        .agg(F.max_by("response", F.struct("captured_at", "record_id")).alias("latest"))
    )
    every = read.select("address_key", "span").distinct().join(spans, ["address_key", "span"], "left")
    earlier = every.select("address_key", "span", F.last("latest", ignorenulls=True).over(across).alias("before"))
    found = read.withColumn("near", F.last("response", ignorenulls=True).over(within)).join(earlier, ["address_key", "span"])
    origin = F.when(F.col("address").isNotNull() & F.col("captured_at").isNotNull(), F.coalesce("near", "before"))
    found = found.withColumn("origin", F.when(F.col("kind") == "response", F.lit(None)).otherwise(origin))

    def agree(one: Column, other: Column) -> Column:
        return F.when(one.isNotNull() & other.isNotNull(), one == other)

    def tag(headers: str) -> Column:
        return F.regexp_replace(F.col(headers)["etag"], "^W/", "")

    same = F.coalesce(
        agree(tag("headers"), tag("origin.headers")),
        agree(F.col("headers")["last-modified"], F.col("origin.headers")["last-modified"]),
        agree(F.col("digest"), F.col("origin.digest")),
    )
    status = (
        F.when(F.col("kind") == "response", "response")
        .when(F.col("origin").isNull(), "missing")
        .when(same.isNull(), "unchecked")
        .when(same, "resolved")
        .otherwise("changed")
    )
    renewed = F.map_filter("headers", lambda name, _: name.isin(*RENEWED_HEADERS))
    kept = F.map_filter("origin.headers", lambda name, _: ~F.array_contains(F.map_keys(renewed), name))
    return found.withColumn("status", status).select(
        "record_id",
        "address",
        "kind",
        F.when(F.col("kind") == "response", F.col("record_id")).otherwise(F.col("origin.record_id")).alias("response_id"),
        "status",
        F.when(F.col("status").isin("resolved", "unchecked"), F.map_concat(kept, renewed)).otherwise(F.col("headers")).alias("headers"),
    )

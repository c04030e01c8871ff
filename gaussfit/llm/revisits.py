"""Not-modified revisits in web archives, resolved to the responses that they repeat.

A crawler that is told "304 Not Modified" stores a revisit record without a
body.  Its content is that of the latest earlier full response of the same URL,
provided that the validators agree; the headers are those of that response,
renewed by what a 304 may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 response renews (RFC 9110, 15.4.5); all others stay as stored.
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "vary")
#: Query parameters that only say where a visitor came from.
TRACKING = "^(utm_[a-z]+|gclid|fbclid)$"
#: Seconds of one URL's captures that are looked at together.
SLICE_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same page; null stays null.

    Scheme, user, default port, ``www.`` and fragment go; the host is
    lower-cased; query parameters are sorted, without those for tracking; an
    empty path is ``/``.
    """
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    rest = F.regexp_replace(plain, "^(?i)[a-z][a-z0-9+.-]*://", "")
    host = F.regexp_extract(rest, "^[^/?]*", 0)
    name = F.regexp_replace(F.regexp_replace(F.lower(host), "^.*@", ""), r"(^www\.)|(:(80|443)$)", "")
    path = F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1)
    query = F.regexp_extract(rest, r"\?(.*)$", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~F.lower(F.split_part(p, F.lit("="), F.lit(1))).rlike(TRACKING)))
    return F.concat(name, F.when(path == "", "/").otherwise(path), F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _plain_tag(tag: Column) -> Column:
    return F.regexp_replace(tag, "^W/", "")  # a 304 needs weak comparison only


def resolve_revisits(records: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Every record with the one that holds its content, and its full headers.

    ``records``: ``record_id``, ``url``, ``captured_at`` (timestamp), ``status``
    (int) and ``headers`` (map, lower-case names).  Status 200 is a full
    response, 304 a revisit.  Returns ``record_id``, ``url_key``, ``captured_at``,
    ``content_id``, ``outcome`` and ``headers``.  Outcomes: ``full`` (holds its own
    content), ``resolved``, ``unchecked`` (the latest earlier response is taken,
    but shares no validator with the revisit), ``changed`` (the validators disagree
    with that response), ``orphan`` (no earlier response), ``other`` (any other
    status, or no URL or time).  Without a content record ``content_id`` is null and
    the headers are the record's own.  At equal times the smaller id is earlier.

    The latest response is looked up in slices of time: each slice passes on one
    row, so a URL with very many captures is spread over many tasks.
    """
    key = F.when(F.col("captured_at").isNotNull(), canonical_url(F.col("url")))
    own = records.select("record_id", key.alias("url_key"), "captured_at", "status", "headers")
    known = own.where("url_key IS NOT NULL AND status IN (200, 304)").withColumn(
        "slice", F.floor(F.unix_timestamp("captured_at") / slice_seconds))
    full = F.when(F.col("status") == 200, F.struct("captured_at", "record_id", "headers"))
    ends = known.where("status = 200").groupBy("url_key", "slice").agg(
        F.max_by(F.struct("captured_at", "record_id", "headers"), F.struct("captured_at", "record_id")).alias("last"))
    slices = known.select("url_key", "slice").distinct().join(ends, ["url_key", "slice"], "left")
    before = Window.partitionBy("url_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("url_key", "slice", F.last("last", ignorenulls=True).over(before).alias("carried"))
    inside = Window.partitionBy("url_key", "slice").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    found = known.withColumn("stored", F.last(full, ignorenulls=True).over(inside)).join(slices, ["url_key", "slice"]).withColumn(
        "stored", F.coalesce("stored", "carried"))

    tag, stored_tag = F.col("headers")["etag"], F.col("stored.headers")["etag"]
    date, stored_date = F.col("headers")["last-modified"], F.col("stored.headers")["last-modified"]
    agrees = F.when(tag.isNotNull() & stored_tag.isNotNull(), _plain_tag(tag) == _plain_tag(stored_tag)).otherwise(
        date == stored_date)
    outcome = F.when(F.col("status") == 200, "full").when(F.col("stored").isNull(), "orphan").when(
        agrees, "resolved").when(agrees.isNull(), "unchecked").otherwise("changed")
    repeats = F.col("outcome").isin("resolved", "unchecked")
    renewed = F.map_filter("headers", lambda k, v: k.isin(*RENEWED))
    kept = F.map_filter(F.col("stored.headers"), lambda k, v: ~F.coalesce(F.map_contains_key(renewed, k), F.lit(False)))
    merged = F.map_concat(F.coalesce(kept, F.create_map().cast("map<string,string>")),
                          F.coalesce(renewed, F.create_map().cast("map<string,string>")))
    results = found.withColumn("outcome", outcome).select(
        "record_id", "url_key", "captured_at",
        F.when(F.col("outcome") == "full", F.col("record_id")).when(repeats, F.col("stored.record_id")).alias("content_id"),
        "outcome", F.when(repeats, merged).otherwise(F.col("headers")).alias("headers"))
    others = own.where("url_key IS NULL OR status IS NULL OR status NOT IN (200, 304)").select(
        "record_id", "url_key", "captured_at", F.lit(None).cast(own.schema["record_id"].dataType).alias("content_id"),
        F.lit("other").alias("outcome"), "headers")
    return results.unionByName(others)

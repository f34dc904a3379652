"""Web archive revisits: give "not modified" records the response that they stand for.

A crawler that revisits a page may get status 304 and no content.  Such a
record is joined as of its time to the latest earlier full response of the same
canonical address.  The join holds if the validators agree; then the stored
headers are updated with those the 304 may change.

A popular address can have a large share of all records, so its history is cut
into slices of time.  Records see the responses of their own slice through a
window, and the last response before it through one row per slice.  Contents
are not copied: a resolved record names the response that holds them.

Defined results for odd rows: a record without an address, a time or an earlier
response is ``missing``; a response at the same instant is not earlier; of
several latest ones that with the greatest record_id counts; header names match
in any case; repeated rows are resolved each; an empty table gives an empty
result; further columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Describe the stored content or one connection, so a 304 must not change them.
KEPT_HEADERS = ("content-encoding", "content-length", "content-range", "content-type", "transfer-encoding",
                "connection", "keep-alive", "trailer", "upgrade", "proxy-authenticate")
SLICE_SECONDS = 6 * 3600


def canonical_url(url: Column) -> Column:
    """The address without fragment, default port, tracking parameters and last slash; scheme and host in lower case."""
    url = F.regexp_replace(F.trim(url), "#.*$", "")
    site = F.lower(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    site = F.regexp_replace(site, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    rest = F.substr(url, F.length(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1)) + 1)
    path, query = F.regexp_extract(rest, r"^([^?]*)", 1), F.regexp_extract(rest, r"\?(.*)$", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(r"^(utm_[a-z]+|ref|fbclid|gclid)=")))
    return F.concat(site, F.regexp_replace(path, "/$", ""),
                    F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _headers(column: str) -> Column:
    """Header names in lower case, the last value of a repeated name, as a sorted array (maps have no order)."""
    entries = F.transform(F.map_entries(F.coalesce(column, F.create_map().cast("map<string,string>"))),
                          lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_sort(F.array_distinct(F.transform(entries, lambda e: e["key"])))
    return F.transform(names, lambda n: F.struct(n.alias("key"), F.element_at(
        F.filter(entries, lambda e: e["key"] == n), -1)["value"].alias("value")))


def _value(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda e: e["key"] == name), 0)["value"]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per 304 record: ``outcome``, the full response's ``response_id`` and the merged ``headers``.

    ``records`` has ``record_id``, ``url``, ``fetched_at``, ``status``,
    ``headers`` (a map) and ``payload_digest``.  The outcome is ``resolved``,
    ``changed`` (the validators disagree) or ``missing``.
    """
    seen = records.where("status IN (200, 304)").select(
        "record_id", "url", canonical_url(F.col("url")).alias("page"), F.unix_micros("fetched_at").alias("at"),
        "fetched_at", "status", _headers("headers").alias("own"), "payload_digest")
    full = F.when(F.col("status") == 200, F.struct("at", "record_id", "payload_digest", F.col("own").alias("stored")))
    seen = seen.withColumn("slice", F.floor(F.col("at") / (SLICE_SECONDS * 1_000_000))).withColumn("full", full)
    inside = Window.partitionBy("page", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("page_").orderBy("slice_").rowsBetween(Window.unboundedPreceding, -1)
    slices = seen.where("at IS NOT NULL AND page IS NOT NULL").groupBy(
        F.col("page").alias("page_"), F.col("slice").alias("slice_")).agg(F.max("full").alias("last"))
    carried = slices.select("page_", "slice_", F.max("last").over(before).alias("carried"))
    found = seen.withColumn("latest", F.max("full").over(inside)).where("status = 304").join(
        carried, (F.col("page") == F.col("page_")) & (F.col("slice") == F.col("slice_")), "left").withColumn(
        "base", F.when(F.col("at").isNotNull() & F.col("page").isNotNull(), F.coalesce("latest", "carried")))

    stored, own = F.col("base.stored"), F.col("own")
    weak = lambda tag: F.regexp_replace(tag, "^W/", "")
    tag, date = _value(own, "etag"), _value(own, "last-modified")
    agrees = F.when(tag.isNotNull(), weak(tag).eqNullSafe(weak(_value(stored, "etag")))).when(
        date.isNotNull(), date.eqNullSafe(_value(stored, "last-modified"))).otherwise(True)
    outcome = F.when(F.col("base").isNull(), "missing").when(agrees, "resolved").otherwise("changed")
    new = F.filter(own, lambda e: ~e["key"].isin(list(KEPT_HEADERS)))
    replaced = F.transform(new, lambda e: e["key"])
    merged = F.map_from_entries(F.concat(F.filter(stored, lambda e: ~F.array_contains(replaced, e["key"])), new))
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", F.col("page").alias("canonical_url"), "fetched_at", "outcome",
        F.when(resolved, F.col("base.record_id")).alias("response_id"),
        F.when(resolved, F.col("base.payload_digest")).alias("payload_digest"),
        F.when(resolved, merged).alias("headers"))

"""Resolve not-modified captures of a web archive to the pages they stand for.

A crawler that is told "not modified" stores a revisit without a body. Each is
joined to the latest earlier full response of the same canonical URL; if the
validators agree, it gets that response's body and headers, updated by those
headers that a not-modified answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.common import stored

# Headers that describe the stored body and therefore stay as they were.
KEPT_HEADERS = ("content-length", "content-encoding", "content-type", "content-range", "content-md5", "transfer-encoding", "trailer")
TRACKING = "utm_[a-z]+|gclid|fbclid|sessionid"
SLOT_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, "www.", default port, fragment, tracking parameters and last slash.

    Hosts are lowered and parameters sorted. Null stays null.
    """
    plain = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^(?i)https?://(?:[^/@?]*@)?(?:www\\.)?", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(plain, "^[^/?]*", 0), ":(?:80|443)?$", ""))
    path = F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*([^?]*)", 1), "/+$", "")
    fields = F.filter(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(f"^(?i)(?:{TRACKING})(?:=|$)"))
    query = F.array_join(F.array_sort(fields), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _header(headers: Column, name: str) -> Column:
    return F.try_element_at(headers, F.lit(name))


def latest_before(records: DataFrame) -> DataFrame:
    """(record_id, original_id) for revisits with an earlier full response of the same URL.

    ``records`` has record_id, url, at (seconds) and full. A URL's records are
    cut into days: each looks within its day first and then at the last full
    response of earlier days, so one URL's records never meet in one task.
    """
    day = records.where("url is not null and at is not null").withColumn("day", F.floor(F.col("at") / SLOT_SECONDS))
    full = F.when(F.col("full"), F.struct("at", "record_id"))
    earlier = Window.partitionBy("url").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = day.groupBy("url", "day").agg(F.max(full).alias("_last"))
    carried = days.select("url", "day", F.max("_last").over(earlier).alias("_carried"))
    same_day = Window.partitionBy("url", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = day.withColumn("_same", F.max(full).over(same_day)).where(~F.col("full")).join(carried, ["url", "day"])
    return found.select("record_id", F.coalesce("_same", "_carried")["record_id"].alias("original_id")).where("original_id is not null")


def validators_agree(new: Column, old: Column, new_digest: Column, old_digest: Column) -> Column:
    """Compare entity tags if both answers have one, else dates of last change, else digests; null if nothing compares."""
    tag = lambda h: F.regexp_replace(_header(h, "etag"), "^W/", "")
    changed = lambda h: _header(h, "last-modified")
    return F.coalesce(tag(new) == tag(old), changed(new) == changed(old), new_digest == old_digest)


def resolve(records: DataFrame) -> DataFrame:
    """One row per revisit: record_id, uri, original_id, outcome, headers and body.

    ``records`` has record_id (unique), uri, captured_at, kind ("response" or
    "revisit"), status, headers (lower-case names), digest and body. The outcome
    is "resolved", "changed" when validators disagree, "unchecked" when there
    are none to compare, or "no original"; only resolved revisits get a body.
    Other kinds, null ones included, and answers other than 200 are ignored.
    """
    is_full = (F.col("kind") == "response") & (F.col("status") == 200)
    known = records.where(is_full | (F.col("kind") == "revisit"))
    narrow = known.select("record_id", canonical_url(F.col("uri")).alias("url"), F.col("captured_at").cast("timestamp").cast("bigint").alias("at"), is_full.alias("full"))
    links = latest_before(stored(narrow, "captures"))
    revisits = records.where("kind = 'revisit'").select("record_id", "uri", "headers", "digest").join(links, "record_id", "left")
    originals = records.where(is_full).select(
        F.col("record_id").alias("original_id"), F.col("headers").alias("_headers"), F.col("digest").alias("_digest"), "body"
    )
    joined = revisits.join(originals, "original_id", "left")
    agree = validators_agree(F.col("headers"), F.col("_headers"), F.col("digest"), F.col("_digest"))
    outcome = (
        F.when(F.col("original_id").isNull(), "no original").when(agree, "resolved").when(~agree, "changed").otherwise("unchecked")
    )
    none = F.create_map().cast("map<string,string>")
    new = F.map_filter(F.coalesce("headers", none), lambda name, _: ~name.isin(*KEPT_HEADERS))
    old = F.map_filter(F.coalesce("_headers", none), lambda name, _: ~F.map_contains_key(new, name))
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id",
        "uri",
        "original_id",
        "outcome",
        F.when(resolved, F.map_concat(old, new)).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("body")).alias("body"),
    )

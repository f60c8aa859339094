"""Resolving not-modified revisits of a web archive to the responses they repeat.

A crawler that asks for a page again and is told "not modified" stores a revisit without content. Each
revisit is resolved by an as-of join: the latest full response to the same canonical URL before it. The
revisit's validator must be the stored one: the entity tag, compared weakly, or else the date of the last
change. Then the content is taken from the response, and its headers are brought up to date with those
of the revisit, except headers that describe the stored content or one connection.

Records have the columns `record_id`, `url`, `fetched_at`, `headers` (array of `name`, `value`) and
`content`; a record without content is a revisit. Ids may be missing or repeated, as in an archive that was
loaded twice: every revisit gives one row, and equal responses count once. Contents take no part in the
search, only a hash that tells responses apart. Each URL's
timeline is cut into hours, and what came before an hour is carried into it, so a URL with very many
records is shared by many tasks.

Defined results, in `outcome`: `resolved`; `changed`, if the validator is another; `unverified`, if the
two records have no validator in common; `missing`, if no earlier response, no valid URL or no time is
known. Only resolved revisits get content. Of records fetched at one time, the smaller id is the earlier, and
a missing one the earliest; of those with one id, the response is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from svodka.functions.urls import normalize_url
from svodka.operators.sequence import time_chunk

# headers of the stored content, and those that hold for one connection
KEPT_HEADERS = ("content-encoding", "content-length", "content-location", "content-range", "content-type", "etag")
CONNECTION_HEADERS = ("connection", "keep-alive", "proxy-authenticate", "proxy-authorization", "te", "trailer",
                      "transfer-encoding", "upgrade")


def header(headers: Column | str, name: str) -> Column:
    """The first value of a header, whatever the case of its name; null if there is none."""
    return F.trim(F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"])


def merge_headers(stored: Column, new: Column) -> Column:
    """`stored` with the permitted headers of `new` in place of its own."""
    no_headers = F.array().cast("array<struct<name:string,value:string>>")
    permitted = F.filter(F.coalesce(new, no_headers), lambda h: ~F.lower(h["name"]).isin(*KEPT_HEADERS, *CONNECTION_HEADERS))
    names = F.transform(permitted, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(F.coalesce(stored, no_headers), lambda h: ~F.array_contains(names, F.lower(h["name"]))), permitted)


def _response_hash() -> Column:
    return F.xxhash64("record_id", "url", "fetched_at", "headers", "content")


def latest_responses(records: DataFrame) -> DataFrame:
    """Every revisit with `origin`, the latest response to its URL before it, or null: its `fetched_at`, `record_id` and `hash`."""
    is_response = F.col("content").isNotNull()
    at = F.struct("fetched_at", "record_id", (~is_response).alias("revisit"), F.when(is_response, _response_hash()).alias("hash"))
    places = records.select("record_id", "url", "fetched_at", F.when(~is_response, F.col("headers")).alias("headers"),
                            normalize_url("url").alias("page"), time_chunk("fetched_at").alias("hour"), at.alias("at")) \
        .withColumn("response", F.when(~F.col("at.revisit"), F.col("at")))
    placed = places.where("page is not null and hour is not null")
    within = Window.partitionBy("page", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy("page", "hour").agg(F.max("response").alias("latest")) \
        .select("page", "hour", F.max("latest").over(before).alias("carried"))
    revisit = ["record_id", "url", "fetched_at", "headers"]
    found = (placed.withColumn("same_hour", F.max("response").over(within)).where("response is null")
             .join(carried, ["page", "hour"]).select(*revisit, F.coalesce("same_hour", "carried").alias("origin")))
    return found.unionByName(places.where("response is null and (page is null or hour is null)")
                             .select(*revisit, F.lit(None).cast(found.schema["origin"].dataType).alias("origin")))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every revisit with `origin_id`, `outcome`, and the headers and content it stands for."""
    # equal responses are dropped by more columns than the join uses, so that it deals them out anew and can split a
    # response with very many revisits
    origins = records.where("content is not null").select(
        F.col("record_id").alias("stored_id"), F.col("fetched_at").alias("stored_at"), _response_hash().alias("hash"),
        F.col("headers").alias("stored"), "content").dropDuplicates(["stored_id", "stored_at", "hash"])
    revisits = latest_responses(records).select("*", F.col("origin.record_id").alias("origin_id"), F.col("origin.fetched_at").alias("stored_at"), "origin.hash")
    joined = revisits.join(origins, ["stored_at", "hash"], "left")
    tag = lambda headers: F.regexp_replace(header(headers, "etag"), "^W/", "")
    same = F.coalesce(tag("headers") == tag("stored"), header("headers", "last-modified") == header("stored", "last-modified"))
    outcome = (F.when(F.col("content").isNull(), "missing").when(same.isNull(), "unverified").when(same, "resolved").otherwise("changed"))
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "fetched_at", "origin_id", "outcome",
        F.when(resolved, merge_headers(F.col("stored"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("content")).alias("content"))

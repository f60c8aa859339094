"""News pages that are fetched again and again: which text each fetch stands for, and which organisations it names."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from svodka.functions.clean import clean_name
from svodka.functions.urls import normalize_url
from svodka.operators.dedup import latest_per_key
from svodka.plans.parties import party_snapshot, resolve
from svodka.session import arrow_batches, cut_lineage
from svodka.sources.html import page_text
from svodka.sources.tables import load

NOT_MODIFIED = 304


def etag(headers: Column | str) -> Column:
    """The value of the first ETag header, which names a text whether or not the tag is weak; null if there is none."""
    values = F.filter(headers, lambda header: F.lower(header["name"]) == "etag")
    value = F.regexp_replace(F.trim(F.get(values, F.lit(0))["value"]), "^W/", "")
    return F.when(value != "", value)


def _has_text() -> Column:
    return (F.col("http_status") == 200) & (F.col("html") != "")


def contents(fetches: DataFrame) -> DataFrame:
    """Every fetch with a valid address, and the fetch whose text it stands for.

    A fetch with a text of its own stands for that. An answer of "not modified" stands for the latest earlier text of the
    address with the same ETag, or without one for the latest text. ``changed`` tells whether the text differs from
    that of the address's fetch before. Texts are compared by a digest, so they stay where they are."""
    lines = fetches.select("fetch_id", normalize_url("url").alias("norm_url"), "fetched_at", "http_status", etag("headers").alias("etag"),
                           F.when(_has_text(), F.struct(F.col("fetch_id").alias("content_id"), F.sha2("html", 256).alias("digest"))).alias("text"))
    lines = lines.where("norm_url is not null")

    def earlier(*keys: str) -> Window:
        return Window.partitionBy(*keys).orderBy("fetched_at", "fetch_id").rowsBetween(Window.unboundedPreceding, -1)

    by_tag, latest = (F.last("text", ignorenulls=True).over(earlier(*keys)) for keys in (("norm_url", "etag"), ("norm_url",)))
    lines = lines.withColumn("by_tag", by_tag).withColumn("latest", latest)
    meant = F.when(F.col("http_status") == NOT_MODIFIED, F.when(F.col("etag").isNull(), F.col("latest")).otherwise(F.col("by_tag")))
    lines = lines.withColumn("text", F.coalesce("text", meant))
    before = F.last("text", ignorenulls=True).over(earlier("norm_url"))
    return lines.select("fetch_id", "norm_url", "fetched_at", "http_status", "text.content_id", (F.col("text.digest") != before["digest"]).alias("changed"))


def texts(fetches: DataFrame) -> DataFrame:
    return fetches.where(_has_text()).select(F.col("fetch_id").alias("content_id"), "html")


def resolve_fetches(fetches: DataFrame) -> DataFrame:
    """The fetches of `contents` with the text that each stands for."""
    return contents(fetches).join(texts(fetches), "content_id", "left") \
        .select("fetch_id", "norm_url", "fetched_at", "http_status", "content_id", "changed", "html")


def resolve_page_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Every fetch of a news page with the text that it stands for."""
    return resolve_fetches(load(spark, root, "page_fetches"))


WORD = r"[\p{L}\p{N}]"
PLACES = "norm_url string, core string, before string, after string"
PLACES_AT_ONCE = 10_000
PAGES_AT_ONCE = 1000


def places_of(sizes: list[int], around: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that lists all runs of so many words of each page's text as they are written, each with the signs around it.

    A text has many more runs than words, so they leave the task in batches of at most ``PLACES_AT_ONCE``."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for url, text in ((url.as_py(), text.as_py() or "") for batch in batches for url, text in zip(*batch.columns)):
            words = [found.span() for found in re.finditer(r"[^\W_]+", text)]
            for size in sizes:
                for first in range(0, len(words) - size + 1, PLACES_AT_ONCE):
                    spans = [(start, end) for (start, _), (_, end) in zip(words[first:first + PLACES_AT_ONCE], words[first + size - 1:])]
                    yield pa.RecordBatch.from_pydict({
                        "norm_url": [url] * len(spans), "core": [text[start:end] for start, end in spans],
                        "before": [text[max(start - around, 0):start] for start, _ in spans], "after": [text[end:end + around] for _, end in spans]})

    return runs


def find_names(pages: DataFrame, names: DataFrame) -> DataFrame:
    """How often each page's ``text`` has each ``full_name``, with no letter or digit directly before or after it.

    A name is looked up by what lies between its first and its last letter or digit, by an equal join with the runs of as many
    words in the texts, so neither side has to fit into memory. Names without a letter or digit are not looked for."""
    core = F.regexp_extract("full_name", f"{WORD}(.*{WORD})?", 0)
    names = names.where(core != "").select("full_name", core.alias("core"), F.regexp_extract("full_name", f"^[^\\p{{L}}\\p{{N}}]*", 0).alias("lead"),
                                           F.regexp_extract("full_name", f"[^\\p{{L}}\\p{{N}}]*$", 0).alias("trail"))
    words = F.size(F.regexp_extract_all("core", F.lit(f"{WORD}+"), F.lit(0)))
    sizes, around = names.agg(F.collect_set(words), F.max(F.greatest(F.length("lead"), F.length("trail")))).first()
    places = pages.select("norm_url", "text").mapInArrow(places_of(sorted(sizes), (around or 0) + 1), PLACES)
    fits = F.col("before").endswith(F.col("lead")) & F.col("after").startswith(F.col("trail"))
    # beyond its own signs, a name must not touch a word
    free = ~F.expr("substring(before, 1, length(before) - length(lead))").rlike(f"{WORD}$") & ~F.expr("substring(after, length(trail) + 1)").rlike(f"^{WORD}")
    return places.join(names, "core").where(fits & free).groupBy("norm_url", "full_name").agg(F.count("*").alias("n_mentions"))


def party_news_mentions(spark: SparkSession, root: str) -> DataFrame:
    """The organisations of the register that the current text of each news page names, and how many parties bear the name."""
    fetches = load(spark, root, "page_fetches")
    latest = latest_per_key(contents(fetches).where("content_id is not null"), ["norm_url"], ["fetched_at", "fetch_id"], keep=["fetched_at", "content_id"])
    pages = latest.join(texts(fetches), "content_id").select("norm_url", clean_name(page_text("html")).alias("text"))
    snapshot = cut_lineage(party_snapshot(spark, root))
    bearers = snapshot.where("kind = 'org' and full_name != ''").select("source_id", "party_key", "full_name")
    parties = resolve(snapshot).select("source_id", "party_key", "party_id")
    names = cut_lineage(bearers.join(parties, ["source_id", "party_key"]).groupBy("full_name").agg(F.count_distinct("party_id").alias("n_parties")))
    with arrow_batches(spark, PAGES_AT_ONCE):
        found = cut_lineage(find_names(pages, names.select("full_name")))
    found = found.join(names, "full_name").join(latest.select("norm_url", "fetched_at"), "norm_url")
    return found.select("norm_url", "full_name", "fetched_at", "n_mentions", "n_parties")

"""Quality rules and a likelihood-ratio filter, all in Spark's own functions.

Every document gets counts of its words, marks and repetitions, and fails the base rules when it is
very short or repeats itself. The others are judged by how much likelier their n-grams are in
documents one trusts than in the whole corpus:

1. Words and marks, alone and with their successor, are hashed to `BUCKETS` buckets and counted over
   all documents and over the trusted ones. Only these counts, a fixed number, reach the driver.
2. Each bucket's weight is the log ratio of its smoothed shares in the two counts.
3. A document's likelihood ratio is the mean weight of its n-grams, so length doesn't matter. It is
   kept when that is `LEAST_RATIO` or more.

Defined results: a null text is treated as empty and fails the base rules; without trusted documents
all weights are 0, so only the base rules decide; rows that share a trusted id are all trusted.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from svodka.session import checked_broadcast

BUCKETS = 10_000
LEAST_RATIO = -0.3
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW = 5

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_OR_MARKS = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"


def _all_of(pattern: str) -> Column:
    return F.regexp_extract_all("text", F.lit(pattern), F.lit(0))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _ngrams() -> Column:
    """The two buckets of each token of `tokens`: its own, and that of it and its successor."""
    return F.transform("tokens", lambda token, i: F.struct(
        F.pmod(F.xxhash64(token), F.lit(BUCKETS)).cast("int").alias("one"),
        F.pmod(F.xxhash64(token, F.get("tokens", i + 1), F.lit(2)), F.lit(BUCKETS)).cast("int").alias("two")))


def bucket_weights(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> list[float]:
    """The log ratio of each bucket's share in trusted documents to that in all documents.

    `trusted` has the ids of the trusted ones in its column `id_column`."""
    trusted = trusted.select(F.col(id_column).alias("id")).distinct().withColumn("trusted", F.lit(1))
    tokens = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
              .join(checked_broadcast(trusted), "id", "left").select("trusted", _all_of(_WORD_OR_MARKS).alias("tokens")))
    counts = (tokens.select("trusted", F.explode(_ngrams()).alias("ngram"))
              .select("trusted", F.explode(F.array("ngram.one", "ngram.two")).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("all"), F.count("trusted").alias("trusted")).collect())
    total, total_trusted = sum(r["all"] for r in counts) + BUCKETS, sum(r["trusted"] for r in counts) + BUCKETS
    weights = [math.log(total / total_trusted)] * BUCKETS
    for r in counts:
        weights[r["bucket"]] = math.log((r["trusted"] + 1) / total_trusted) - math.log((r["all"] + 1) / total)
    return weights if total_trusted > BUCKETS else [0.0] * BUCKETS


def _repeated_words() -> Column:
    """How many of `words` lie in a window of `WINDOW` words that occurs twice or more."""
    last = F.size("words") - WINDOW
    windows = F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
        *[F.get("words", i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<bigint>"))

    def places(ordered: Column) -> Column:
        """The places of windows equal to a neighbour in hash order, ascending."""
        again = F.filter(ordered, lambda w, i: (w["hash"] == F.get(ordered, i - 1)["hash"]) | (w["hash"] == F.get(ordered, i + 1)["hash"]))
        return F.array_sort(F.transform(again, lambda w: w["place"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda start, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - start, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _let(_let(ordered, places), covered)).otherwise(0)

    return _let(windows, count)


def judge(docs: DataFrame, weights: list[float], text_column: str = "text") -> DataFrame:
    """Each row of `docs` as the struct `row`, with its counts, `base_failed`, `ratio` and `kept`."""
    weight = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")  # folded to a constant
    texts = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    split = texts.select("*", _all_of(_WORD).alias("words"), _all_of(_WORD_OR_MARKS).alias("tokens"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD))
    each = F.transform(_ngrams(), lambda n: F.get(weight, n["one"]) + F.get(weight, n["two"]))
    counted = split.select(
        "row", F.size("words").cast("long").alias("n_words"),
        (F.length("text") - F.regexp_count("text", F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated_words().cast("long").alias("n_repeat_words"),
        F.coalesce(F.try_divide(F.aggregate(each, F.lit(0.0), lambda total, x: total + x), 2 * F.size("tokens")), F.lit(0.0)).alias("ratio"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= LEAST_RATIO))


def quality_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document; those labelled as good are the trusted ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    weights = bucket_weights(docs, spark.read.parquet(f"{root}/labels.parquet").where("quality = 1"))
    return judge(docs.select("doc_id", "text"), weights).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio")

"""Skew-safe ordered computations per key: running totals and sessions.

A window ``partitionBy(key).orderBy(time)`` sends every row of a key to one
task; one account holding a third of all rows would make that task the whole
job.  These operators split each key's timeline into chunks (a time bucket
such as the hour), compute within ``(key, chunk)`` windows in parallel, and
add what came before each chunk from a small per-chunk table (one row per
key and chunk), the classic two-level prefix scan.  Results are exactly
those of the single ordered window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def time_chunk(ts: str, seconds: int = 3600) -> Column:
    """Chunk id of a timestamp: the index of its ``seconds``-wide bucket."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                   sums: Mapping[str, Column], seq_name: str = "seq") -> DataFrame:
    """Add a 1-based position ``seq_name`` and inclusive running sums per key.

    ``order`` must be a total order within each key, and ``chunk`` must not
    decrease along it (a time bucket of the first order column).
    """
    keys = list(keys)
    d = df.withColumn("_chunk", chunk)
    part = [*keys, "_chunk"]
    lw = Window.partitionBy(*part).orderBy(*order)
    lw_run = lw.rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_lseq", F.row_number().over(lw))
    for name, c in sums.items():
        d = d.withColumn(f"_l_{name}", F.sum(c).over(lw_run))
    per_chunk = d.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"),
                                     *[F.sum(c).alias(f"_t_{name}") for name, c in sums.items()])
    cw = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(*part, F.coalesce(F.sum("_n").over(cw), F.lit(0)).alias("_cn"),
                             *[F.sum(f"_t_{name}").over(cw).alias(f"_c_{name}") for name in sums])
    out = d.join(carry, part)
    out = out.withColumn(seq_name, (F.col("_cn") + F.col("_lseq")).cast("bigint"))
    for name in sums:
        prior = F.col(f"_c_{name}")
        local = F.col(f"_l_{name}")
        out = out.withColumn(name, F.when(prior.isNull(), local).otherwise(prior + F.coalesce(local, F.lit(0))))
    drop = ["_chunk", "_lseq", "_cn", *[f"_l_{n}" for n in sums], *[f"_c_{n}" for n in sums]]
    return out.drop(*drop)


def sessions(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int,
             chunk_seconds: int = 3600) -> DataFrame:
    """Gap-based sessions per key: a row starts a new session when it comes
    more than ``gap_seconds`` after the key's previous row (exactly the gap
    stays in the session).  Returns one row per session with
    ``session_start``, ``session_end`` and ``n_payments``."""
    keys = list(keys)
    gap = gap_seconds * 1_000_000
    # Session boundaries depend only on the distinct times of a key, which
    # are totally ordered; rows sharing a time are carried as a count.
    d = (df.select(*keys, F.unix_micros(ts).alias("_us")).groupBy(*keys, "_us")
           .agg(F.count(F.lit(1)).alias("_cnt"))
           .withColumn("_chunk", F.floor(F.col("_us") / F.lit(chunk_seconds * 1_000_000)).cast("bigint")))
    part = [*keys, "_chunk"]
    lw = Window.partitionBy(*part).orderBy("_us")
    d = d.withColumn("_prev", F.lag("_us").over(lw))
    stats = d.groupBy(*part).agg(F.min("_us").alias("_lo"), F.max("_us").alias("_hi"))
    kw = Window.partitionBy(*keys).orderBy("_chunk")
    stats = stats.withColumn("_prev_hi", F.lag("_hi").over(kw))
    stats = stats.withColumn("_first_new", F.col("_prev_hi").isNull() | (F.col("_lo") - F.col("_prev_hi") > gap))
    d = d.join(stats.select(*part, "_first_new"), part)
    new = F.when(F.col("_prev").isNull(), F.col("_first_new")).otherwise(F.col("_us") - F.col("_prev") > gap)
    d = d.withColumn("_new", new)
    start_here = F.when(F.col("_new"), F.col("_us"))
    d = d.withColumn("_local_start", F.last(start_here, ignorenulls=True).over(
        lw.rowsBetween(Window.unboundedPreceding, 0)))
    last_in_chunk = d.groupBy(*part).agg(F.max(start_here).alias("_last_start"))
    carry = last_in_chunk.withColumn("_carry", F.last("_last_start", ignorenulls=True).over(
        kw.rowsBetween(Window.unboundedPreceding, -1))).select(*part, "_carry")
    d = d.join(carry, part).withColumn("_start", F.coalesce("_local_start", "_carry"))
    out = d.groupBy(*keys, "_start").agg(F.max("_us").alias("_end"), F.sum("_cnt").alias("n_payments"))
    return out.select(*keys, F.timestamp_micros("_start").alias("session_start"),
                      F.timestamp_micros("_end").alias("session_end"), F.col("n_payments").cast("bigint"))


def band_self_join(df: DataFrame, keys: Sequence[str], ts: str, max_seconds: int, id_col: str) -> DataFrame:
    """Ordered pairs (first, second) of rows with equal ``keys`` where second
    comes 0 to ``max_seconds`` after first (equal times: smaller id first).

    Rows are bucketed by ``max_seconds``-wide time buckets and joined on the
    keys and the same or the next bucket, so only near rows are compared and
    no key ever forms all of its pairs.
    """
    width = max_seconds * 1_000_000
    base = df.withColumn("_us", F.unix_micros(ts)).withColumn("_b", F.floor(F.col("_us") / F.lit(width)))
    a = base.select(*keys, F.col(id_col).alias("first_id"), F.col("_us").alias("_ua"), F.col("_b").alias("_bucket"))
    b = base.select(*keys, F.col(id_col).alias("second_id"), F.col("_us").alias("_ub"),
                    F.explode(F.array(F.col("_b"), F.col("_b") - 1)).alias("_bucket"))
    j = a.join(b, [*keys, "_bucket"])
    g = F.col("_ub") - F.col("_ua")
    j = j.where((g >= 0) & (g <= width) & ((g > 0) | (F.col("first_id") < F.col("second_id"))))
    return j.select("first_id", "second_id", *keys, (g / F.lit(1_000_000)).cast("double").alias("gap_seconds"))

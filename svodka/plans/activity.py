"""Per-party payment behaviour: activity counts, lifecycles, cohorts,
segments, running balances, sessions, refunds, double charges and alerts.

Ordered per-party computations use the chunked operators of
``svodka.operators.sequence`` so that the cash-desk account, which alone
holds a large share of all payments, is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from svodka.functions.times import utc_date, utc_month
from svodka.operators.sequence import band_self_join, running_totals, sessions, time_chunk
from svodka.plans.payments import current, ok_in_rub
from svodka.sources.tables import load

DAY_US = 86_400_000_000
RFM_REFERENCE = "2026-07-01T00:00:00Z"


def _has_party() -> F.Column:
    return F.col("party_key").isNotNull() & (F.col("party_key") != "")


def _current_ok(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    cur = current(load(spark, root, "payments"), columns=("source_id", "ext_party_id", "status", *cols))
    return cur.where((F.col("status") == "ok") & _has_party())


def daily_active_parties(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct paying parties and payments per source and UTC day."""
    cur = _current_ok(spark, root, "txn_time").withColumn("day", utc_date("txn_time"))
    return cur.groupBy("source_id", "day").agg(F.count_distinct("party_key").alias("active_parties"),
                                               F.count(F.lit(1)).alias("n_payments"))


def approx_daily_active_parties(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct paying parties per source and day from a HyperLogLog++ sketch
    (fixed memory per group, mergeable across tasks); counts stay exact."""
    cur = _current_ok(spark, root, "txn_time").withColumn("day", utc_date("txn_time"))
    return cur.groupBy("source_id", "day").agg(
        F.approx_count_distinct("party_key", rsd).cast("bigint").alias("active_parties"),
        F.count(F.lit(1)).alias("n_payments"))


def approx_amount_percentiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of rouble amounts per
    source and month from a bounded quantile sketch (rank error at most
    n / ``accuracy``)."""
    pay = ok_in_rub(spark, root, ["source_id"]).where(F.col("amount_rub") > 0)
    pay = pay.withColumn("month", utc_month("txn_time"))
    g = pay.groupBy("source_id", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("amount_rub").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("_p"))
    return g.select("source_id", "month", "n", F.col("_p")[0].cast("double").alias("p50"),
                    F.col("_p")[1].cast("double").alias("p90"), F.col("_p")[2].cast("double").alias("p99"))


def approx_heavy_hitter_parties(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Parties with more than ``share`` of their source's current payments.

    One pass of map-side combined counts per (source, party) (the hash
    aggregation spills instead of growing memory), then a filter against the
    source totals; the reported counts are exact.
    """
    cur = current(load(spark, root, "payments"), columns=("source_id", "ext_party_id")).where(_has_party())
    per = cur.groupBy("source_id", "party_key").agg(F.count(F.lit(1)).alias("est_count"))
    total = per.groupBy("source_id").agg(F.sum("est_count").alias("_total"))
    return (per.join(total, "source_id").where(F.col("est_count") > F.col("_total") * share)
               .select("source_id", "party_key", "est_count"))


def party_payment_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last ok payment of each payer, count and active days."""
    cur = _current_ok(spark, root, "txn_time")
    g = cur.groupBy("source_id", "party_key").agg(
        F.min_by(F.struct("txn_time", "pay_id"), F.struct("txn_time", "pay_id")).alias("_f"),
        F.max_by(F.struct("txn_time", "pay_id"), F.struct("txn_time", "pay_id")).alias("_l"),
        F.count(F.lit(1)).alias("n_payments"), F.count_distinct(utc_date("txn_time")).alias("active_days"))
    return g.select("source_id", "party_key", F.col("_f.txn_time").alias("first_time"),
                    F.col("_f.pay_id").alias("first_id"), F.col("_l.txn_time").alias("last_time"),
                    F.col("_l.pay_id").alias("last_id"), "n_payments", "active_days")


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-payment cohort still paying n months later, up to the last month with a payment."""
    cur = _current_ok(spark, root, "txn_time")
    pm = cur.select("source_id", "party_key", utc_month("txn_time").alias("month")).distinct()
    first = pm.groupBy("source_id", "party_key").agg(F.min("month").alias("cohort"))
    act = (pm.join(first, ["source_id", "party_key"])
             .withColumn("months_after", F.months_between("month", "cohort").cast("int"))
             .groupBy("cohort", "months_after").agg(F.count(F.lit(1)).alias("active")))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    ends = act.groupBy("cohort").agg(F.max(F.add_months("cohort", F.col("months_after"))).alias("end"))
    # one row a cohort, so one task sees all of them
    last = F.max("end").over(Window.partitionBy(F.lit(0)))
    grid = sizes.join(ends, "cohort").select("cohort", "cohort_size", last.alias("last")).select(
        "cohort", "cohort_size", F.explode(F.sequence(F.lit(0), F.months_between("last", "cohort").cast("int"))).alias("months_after"))
    out = grid.join(act, ["cohort", "months_after"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
    return out.select("cohort", F.col("months_after").cast("int"), "cohort_size",
                      F.col("active").cast("bigint"),
                      (F.col("active") / F.col("cohort_size")).cast("double").alias("share"))


def _quintile(x: F.Column, cuts: list, higher_is_better: bool) -> F.Column:
    above = sum((F.when(x > F.lit(c), 1).otherwise(0) for c in cuts if c is not None), F.lit(0))
    q = F.lit(1) + above if higher_is_better else F.lit(5) - above
    return F.when(x.isNull(), F.lit(1 if higher_is_better else 5)).otherwise(q).cast("int")


def party_rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary quintiles (5 best) of every paying
    party.  Quintile cut points come from one bounded quantile sketch over
    all parties, so no task ever sees all parties at once, and equal values
    always share a quintile."""
    pay = ok_in_rub(spark, root, ["source_id", "ext_party_id"]).where(_has_party())
    per = pay.groupBy("source_id", "party_key").agg(
        F.max("txn_time").alias("_last"), F.count(F.lit(1)).alias("frequency"),
        F.sum("amount_rub").cast("decimal(22,2)").alias("monetary"))
    ref = F.lit(RFM_REFERENCE).cast("timestamp")
    per = per.withColumn("recency_days", F.floor((F.unix_micros(ref) - F.unix_micros("_last")) / F.lit(DAY_US)).cast("int"))
    probs = [0.2, 0.4, 0.6, 0.8]
    cuts = per.agg(
        F.percentile_approx("recency_days", probs, 100_000).alias("r"),
        F.percentile_approx("frequency", probs, 100_000).alias("f"),
        F.percentile_approx(F.col("monetary").cast("double"), probs, 100_000).alias("m")).first()
    rc, fc, mc = (list(cuts[i] or []) for i in range(3))
    out = (per.withColumn("r", _quintile(F.col("recency_days"), rc, higher_is_better=False))
              .withColumn("f", _quintile(F.col("frequency"), fc, higher_is_better=True))
              .withColumn("m", _quintile(F.col("monetary").cast("double"), mc, higher_is_better=True)))
    return out.select("source_id", "party_key", "recency_days", "frequency", "monetary", "r", "f", "m",
                      (F.col("r") * 100 + F.col("f") * 10 + F.col("m")).cast("int").alias("segment"))


def party_running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Running net rouble amount of each party in transaction order."""
    pay = ok_in_rub(spark, root, ["source_id", "ext_party_id"])
    pay = pay.where(_has_party() & F.col("amount_rub").isNotNull()) \
             .select("pay_id", "source_id", "party_key", "txn_time", "amount_rub")
    out = running_totals(pay, ["source_id", "party_key"], ["txn_time", "pay_id"], time_chunk("txn_time"),
                         {"running_rub": F.col("amount_rub")})
    return out.select("pay_id", "source_id", "party_key", "txn_time", "amount_rub",
                      F.col("running_rub").cast("decimal(24,2)"), "seq")


def party_activity_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Payment sessions of each party split by more than ``gap_minutes``."""
    cur = current(load(spark, root, "payments"), columns=("source_id", "ext_party_id", "txn_time"))
    cur = cur.where(_has_party())
    return sessions(cur, ["source_id", "party_key"], "txn_time", gap_minutes * 60)


def refund_matching(spark: SparkSession, root: str, window_days: int = 30) -> DataFrame:
    """Each refund against the payment it returns: found, days after, inside
    the allowed window, total refunds above the original, same payer."""
    cur = current(load(spark, root, "payments"), columns=("source_id", "ext_party_id", "txn_time", "amount", "ref_pay_id"))
    refunds = cur.where(F.col("ref_pay_id").isNotNull())
    total = refunds.groupBy("ref_pay_id").agg(F.sum(F.abs("amount")).alias("_refunded"))
    orig = cur.select(F.col("pay_id").alias("ref_pay_id"), F.col("source_id").alias("_os"),
                      F.col("party_key").alias("_ok"), F.col("txn_time").alias("_ot"), F.col("amount").alias("_oa"),
                      F.lit(True).alias("_found"))
    j = refunds.join(orig, "ref_pay_id", "left").join(total, "ref_pay_id", "left")
    found = F.col("_found").isNotNull()
    diff = F.unix_micros("txn_time") - F.unix_micros("_ot")
    return j.select(
        F.col("pay_id").alias("refund_id"), F.col("ref_pay_id").alias("original_id"), found.alias("found"),
        F.when(found, diff / F.lit(DAY_US)).cast("double").alias("days_after"),
        (found & F.coalesce((diff > 0) & (diff <= window_days * DAY_US), F.lit(False))).alias("in_window"),
        (found & F.coalesce(F.col("_refunded") > F.col("_oa"), F.lit(False))).alias("over_refund"),
        (found & F.coalesce((F.col("source_id") == F.col("_os")) & (F.col("party_key") == F.col("_ok")),
                            F.lit(False))).alias("same_party"))


def rapid_repeat_payments(spark: SparkSession, root: str, within_seconds: int = 120) -> DataFrame:
    """Pairs of ok payments of one party with equal amount and currency made
    within ``within_seconds`` of each other (suspected double charges)."""
    cur = _current_ok(spark, root, "txn_time", "amount", "currency").where(F.col("amount").isNotNull())
    cur = cur.withColumn("_cur", F.coalesce("currency", F.lit("\u0000")))
    pairs = band_self_join(cur, ["source_id", "party_key", "amount", "_cur"], "txn_time", within_seconds, "pay_id")
    return pairs.select("first_id", "second_id", "source_id", "party_key", "amount", "gap_seconds")


def party_amount_anomalies(spark: SparkSession, root: str, history: int = 50, min_history: int = 10,
                           z_min: float = 4.0) -> DataFrame:
    """Ok payments at least ``z_min`` standard deviations above the mean of
    the payer's previous ``history`` payments (made strictly earlier).

    Prefix sums of amounts and squares per party (chunked, skew-safe) give
    the sums over any window of earlier payments by two lookups, exactly in
    decimal arithmetic.
    """
    pay = ok_in_rub(spark, root, ["source_id", "ext_party_id"])
    pay = pay.where(_has_party() & (F.col("amount_rub") > 0)) \
             .select("pay_id", "source_id", "party_key", "txn_time", "amount_rub")
    keys = ["source_id", "party_key"]
    x = F.col("amount_rub").cast("decimal(38,2)")
    run = running_totals(pay, keys, ["txn_time", "pay_id"], time_chunk("txn_time"),
                         {"_s1": x, "_s2": x * x})
    run = run.withColumn("_first", F.min("seq").over(Window.partitionBy(*keys, "txn_time")))
    run = run.withColumn("_n", F.least(F.col("_first") - 1, F.lit(history)))
    prefix = run.select(*keys, "seq", "_s1", "_s2")
    hi = prefix.select(*keys, F.col("seq").alias("_hat"), F.col("_s1").alias("_h1"), F.col("_s2").alias("_h2"))
    lo = prefix.select(*keys, F.col("seq").alias("_lat"), F.col("_s1").alias("_o1"), F.col("_s2").alias("_o2"))
    c = (run.where(F.col("_n") >= min_history)
            .withColumn("_hat", F.col("_first") - 1).withColumn("_lat", F.col("_first") - 1 - F.col("_n"))
            .drop("_s1", "_s2"))
    c = c.join(hi, [*keys, "_hat"], "left").join(lo, [*keys, "_lat"], "left")
    s1 = F.col("_h1") - F.coalesce("_o1", F.lit(0))
    s2 = F.col("_h2") - F.coalesce("_o2", F.lit(0))
    n = F.col("_n").cast("double")
    mean = s1.cast("double") / n
    var = (s2 - s1 * s1 / F.col("_n")).cast("double") / (n - 1)
    sd = F.sqrt(F.greatest(var, F.lit(0.0)))
    c = c.withColumn("_sd", sd).withColumn("z", (F.col("amount_rub").cast("double") - mean) / F.col("_sd"))
    return c.where((F.col("_sd") > 0) & (F.col("z") >= z_min)) \
            .select("pay_id", "source_id", "party_key", "amount_rub", "z")

"""Turnover reports over current ok payments in roubles.

Turnover is the sum of ``amount_rub`` of current payments with status ok;
refunds carry negative amounts and so count negative, and payments without a
rouble value are skipped.  All reports aggregate with partial (map-side)
aggregation, so the hot cash-desk account or any other heavy key is summed
inside each task before the small shuffle of partial results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from svodka.functions.times import utc_hour
from svodka.operators.reports import (cube_report, describe_groups, fill_periods, pivot_report,
                                      summarize, top_k, trend, window_metrics)
from svodka.plans.payments import (KNOWN_STATUSES, LAST_DAY, SPAN_END, SPAN_START, current,
                                   month_of, ok_in_rub, with_amount_rub)
from svodka.session import checked_broadcast
from svodka.sources.tables import load

def turnover_sum() -> F.Column:
    return F.sum("amount_rub").cast("decimal(22,2)")


def _sources(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return checked_broadcast(load(spark, root, "source_systems").select("source_id", *cols))


def turnover_by_source_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly turnover and payment counts by region and source, with region
    subtotals, month totals and a grand total (``level`` 0 to 3)."""
    pay = ok_in_rub(spark, root, ["source_id"]).withColumn("month", month_of("txn_time"))
    # subtotals are sums of these sums, so no payment is copied for them
    sums = pay.groupBy("source_id", "month").agg(F.count(F.lit(1)).alias("n"), F.sum("amount_rub").alias("rub"))
    sums = sums.join(_sources(spark, root, "region_name", "code"), "source_id", "left")
    by = ["region_name", "code", "month"]
    sets = [by, ["region_name", "month"], ["month"], []]
    out = summarize(sums, by, [F.sum("n").alias("n_payments"), F.sum("rub").cast("decimal(22,2)").alias("turnover")],
                    grouping_sets=sets, gid_name="_gid")
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 2, 1)
              .when(F.col("_gid") == 6, 2).otherwise(3))
    return out.select("region_name", "code", "month", level.cast("int").alias("level"),
                      "n_payments", "turnover")


def turnover_cube(spark: SparkSession, root: str) -> DataFrame:
    """Turnover over every combination of channel, category and currency."""
    pay = ok_in_rub(spark, root, ["channel", "category"])
    by = ["channel", "category", "currency"]
    sums = pay.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.sum("amount_rub").alias("rub"))
    out = cube_report(sums, by, [F.sum("n").alias("n_payments"), F.sum("rub").cast("decimal(22,2)").alias("turnover")])
    return out.select("channel", "category", "currency", "grouping_id", "n_payments", "turnover")


def status_by_channel_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Payment counts by channel and current status; a status with no
    payments is null, unknown statuses count as ``other``."""
    cur = current(load(spark, root, "payments"), columns=("channel", "status"))
    cur = cur.withColumn("_s", F.when(F.col("status").isin(*KNOWN_STATUSES), F.col("status"))
                         .otherwise(F.lit("other")))
    values = [*KNOWN_STATUSES, "other"]
    piv = pivot_report(cur, ["channel"], "_s", values, F.count(F.lit(1)))
    tot = cur.groupBy("channel").agg(F.count(F.lit(1)).alias("total"))
    return piv.join(tot, "channel").select("channel", *[F.col(v).cast("bigint").alias(v) for v in values],
                                           "total")


def _party_turnover(spark: SparkSession, root: str) -> DataFrame:
    pay = ok_in_rub(spark, root, ["source_id", "ext_party_id"])
    pay = pay.where(F.col("party_key").isNotNull() & (F.col("party_key") != ""))
    return pay.groupBy("source_id", "party_key").agg(
        turnover_sum().alias("turnover"), F.count(F.lit(1)).alias("n_payments"),
        F.max("txn_time").alias("last_time"))


def top_parties_by_turnover(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` payers with the largest turnover in each source."""
    per = _party_turnover(spark, root)
    ranked = top_k(per, ["source_id"], [F.col("turnover").desc_nulls_last(), F.col("party_key").asc()], k)
    return ranked.select("source_id", F.col("rank").cast("int"), "party_key", "turnover", "n_payments")


def monthly_turnover_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly turnover per source over the whole span, missing months as
    zero, with change, running total and a three-month moving average."""
    pay = ok_in_rub(spark, root, ["source_id"])
    pay = pay.where((F.col("txn_time") >= F.lit(f"{SPAN_START}T00:00:00Z").cast("timestamp"))
                    & (F.col("txn_time") < F.lit(f"{SPAN_END}T00:00:00Z").cast("timestamp")))
    monthly = (pay.withColumn("month", month_of("txn_time"))
                  .groupBy("source_id", "month").agg(F.sum("amount_rub").alias("_t")))
    sources = load(spark, root, "payments").select("source_id").distinct()
    grid = fill_periods(sources, SPAN_START, LAST_DAY, "1 month", "month")
    series = (grid.join(monthly, ["source_id", "month"], "left")
                  .withColumn("turnover", F.coalesce("_t", F.lit(0)).cast("decimal(22,2)")).drop("_t"))
    out = trend(series, ["source_id"], "month", "turnover", 3, running_type="decimal(24,2)")
    return out.select("source_id", "month", "turnover", F.col("change").cast("decimal(22,2)"),
                      "running_total", "avg3")


def amount_stats_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per category: count, mean, sample deviation, exact quartiles and the
    correlation of the rouble amount with the UTC hour of day."""
    pay = ok_in_rub(spark, root, ["category"]).where(F.col("amount_rub") > 0)
    pay = pay.withColumn("_hour", utc_hour("txn_time"))
    out = describe_groups(pay, ["category"], "amount_rub", "_hour")
    return out.select("category", "n", "mean", "stddev", "q1", "median", "q3",
                      F.col("corr").alias("corr_hour"))


def hourly_payment_windows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly tumbling windows per source: all current payments, the ok ones
    and their turnover (0 when a window has none)."""
    cur = current(load(spark, root, "payments"), columns=("source_id", "txn_time", "amount", "currency", "status"))
    pay = with_amount_rub(cur, load(spark, root, "fx_rates"))
    ok = F.col("status") == "ok"
    out = window_metrics(pay, ["source_id"], "txn_time", "1 hour", [
        F.count(F.lit(1)).alias("n_payments"),
        F.count(F.when(ok, 1)).alias("n_ok"),
        F.coalesce(F.sum(F.when(ok, F.col("amount_rub"))), F.lit(0)).cast("decimal(22,2)").alias("turnover")])
    return out.select("source_id", "window_start", "window_end", "n_payments", "n_ok", "turnover")


def weekday_hour_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Payment counts by local weekday (1 = Monday) and local hour per source."""
    cur = current(load(spark, root, "payments"), columns=("source_id", "txn_time"))
    cur = cur.join(_sources(spark, root, "tz"), "source_id", "left")
    local = F.from_utc_timestamp("txn_time", F.coalesce(F.col("tz"), F.lit("UTC")))
    cur = cur.withColumn("weekday", ((F.dayofweek(local) + 5) % 7 + 1).cast("int")) \
             .withColumn("_h", F.hour(local))
    hours = list(range(24))
    piv = cur.groupBy("source_id", "weekday").pivot("_h", hours).agg(F.count(F.lit(1)))
    cols = [F.coalesce(F.col(str(h)), F.lit(0)).cast("bigint").alias(f"h{h:02d}") for h in hours]
    out = piv.select("source_id", "weekday", *cols)
    return out.withColumn("total", sum((F.col(f"h{h:02d}") for h in hours), F.lit(0)).cast("bigint"))


def currency_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each currency's share of a source's monthly rouble turnover."""
    pay = ok_in_rub(spark, root, ["source_id"]).where(F.col("amount_rub").isNotNull())
    g = (pay.withColumn("month", month_of("txn_time"))
            .groupBy("source_id", "month", "currency").agg(turnover_sum().alias("turnover")))
    total = F.sum("turnover").over(Window.partitionBy("source_id", "month"))
    share = F.when(total != 0, F.col("turnover").cast("double") / total.cast("double"))
    return g.withColumn("share", share).select("source_id", "month", "currency", "turnover", "share")


def amount_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Payment sizes in rouble decades ``[10^k, 10^(k+1))`` per channel."""
    pay = ok_in_rub(spark, root, ["channel"]).where(F.col("amount_rub") > 0)
    # floor(log10(x)) computed exactly from the digit count of x in kopecks,
    # so exact powers of ten always land in the upper bucket.
    kopecks = (F.col("amount_rub") * 100).cast("bigint").cast("string")
    bucket = (F.length(kopecks) - 3).cast("int")
    g = pay.withColumn("bucket", bucket).groupBy("channel", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount_rub").cast("decimal(22,2)").alias("sum_rub"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("channel"))
    return g.select("channel", "bucket", "n", "sum_rub", share.cast("double").alias("share_n"))

"""Current payments and their rouble value: the base of every payment report.

Banks and point-of-sale systems report a payment again with a higher ``rev``
whenever its status changes and redeliver whole files, so the raw table
holds several lines per payment.  ``current`` collapses them to one row per
``pay_id`` in one grouped aggregation, combined in every task before the shuffle.  Conversion to roubles joins a gap-filled daily rate calendar,
which is small and of fixed size, by broadcast, so the payment side is never
shuffled for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from svodka.functions.times import utc_date, utc_month
from svodka.functions.clean import norm_currency, norm_status, party_key
from svodka.operators.dedup import latest_per_key
from svodka.session import checked_broadcast
from svodka.sources.tables import load

# Currencies the platform accepts; RUB is the home currency (rate 1).
KNOWN_CURRENCIES = ("RUB", "USD", "EUR", "CNY", "KZT", "BYN", "TRY")
HOME_CURRENCY = "RUB"
# Payment statuses the sources report.
KNOWN_STATUSES = ("ok", "declined", "pending", "reversed")
# Business span of the activity data: [start, end).
SPAN_START = "2025-01-01"
SPAN_END = "2026-07-01"
LAST_DAY = "2026-06-30"

PAYMENT_COLUMNS = ("source_id", "ext_party_id", "txn_time", "received_at", "amount", "currency",
                   "channel", "status", "category", "ref_pay_id", "props", "disputed")


def current(raw: DataFrame, columns: Sequence[str] = PAYMENT_COLUMNS,
            counts: bool = False) -> DataFrame:
    """One current row per ``pay_id``: the line with the greatest ``rev``.

    Identical redelivered lines carry the same (pay_id, rev) and are copies,
    so whichever copy wins is the same row.  ``columns`` names the payment
    columns to carry (only those are read from the scan).  The party key
    replaces ``ext_party_id``; status and currency are normalised.  With
    ``counts``, ``n_lines`` (all lines) and ``n_revs`` (distinct revs) are
    added; the few revs of a payment are gathered as a set, as a distinct count
    would shuffle the whole rows twice.
    """
    keep = ["rev"] + [c for c in columns if c != "rev"]
    extra = [F.count(F.lit(1)).alias("n_lines"), F.size(F.collect_set("rev")).cast("long").alias("n_revs")] if counts else []
    cur = latest_per_key(raw, ["pay_id"], [F.col("rev")], keep=keep, extra=extra)
    if "ext_party_id" in keep:
        cur = cur.withColumn("party_key", party_key("ext_party_id")).drop("ext_party_id")
    if "status" in keep:
        cur = cur.withColumn("status", norm_status("status"))
    if "currency" in keep:
        cur = cur.withColumn("currency", norm_currency("currency"))
    return cur


def current_payments(spark: SparkSession, root: str) -> DataFrame:
    """Every current payment with its line and revision counts."""
    cur = current(load(spark, root, "payments"), counts=True)
    return cur.select("pay_id", "rev", "source_id", "party_key", "txn_time", "received_at",
                      "amount", "currency", "channel", "status", "category", "ref_pay_id",
                      "props", "disputed", "n_lines", "n_revs")


def published_rates(fx: DataFrame) -> DataFrame:
    """Non-null rates, republished identical rows counted once."""
    return (fx.where(F.col("rate").isNotNull())
              .select(norm_currency("currency").alias("currency"), "rate_date", "units", "rate")
              .dropDuplicates(["currency", "rate_date"]))


def rate_calendar(fx: DataFrame, end: str | None = None) -> DataFrame:
    """A complete daily calendar of rates per currency.

    From each currency's first non-null rate to ``end`` (default: the later
    of the last activity day and the last published date), every day carries
    the latest rate published on or before it.  Its size is currencies times
    days, independent of the payment volume.
    """
    rates = published_rates(fx)
    if end is None:
        last = rates.agg(F.max("rate_date")).first()[0]
        end = max(str(last), LAST_DAY) if last is not None else LAST_DAY
    first = rates.groupBy("currency").agg(F.min("rate_date").alias("first_day"))
    days = first.select("currency", F.explode(F.sequence("first_day", F.to_date(F.lit(end)))).alias("day"))
    joined = days.join(rates.withColumnRenamed("rate_date", "day"), ["currency", "day"], "left")
    w = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    pub = F.when(F.col("rate").isNotNull(), F.struct(F.col("day").alias("rate_date"), "rate", "units"))
    filled = joined.withColumn("_r", F.last(pub, ignorenulls=True).over(w))
    return filled.select("currency", "day", F.col("_r.rate_date").alias("rate_date"),
                         F.col("_r.rate").alias("rate"), F.col("_r.units").alias("units"),
                         F.col("rate").isNotNull().alias("published"),
                         F.lit(end).cast("date").alias("calendar_end"))


def with_amount_rub(payments: DataFrame, fx: DataFrame) -> DataFrame:
    """Add ``rate_date`` and ``amount_rub`` (amount x rate / units, half-up to
    kopecks) using the rate in force on the UTC day of ``txn_time``."""
    cal = rate_calendar(fx)
    end = cal.select("calendar_end").first()[0]
    cal = checked_broadcast(cal.select(F.col("currency").alias("_cur"), F.col("day").alias("_day_r"),
                                       F.col("rate_date").alias("_rate_date"),
                                       F.col("rate").alias("_rate"), F.col("units").alias("_units")))
    p = payments.withColumn("_day", F.least(utc_date("txn_time"), F.lit(end)))
    j = p.join(cal, (F.col("currency") == F.col("_cur")) & (F.col("_day") == F.col("_day_r")), "left")
    home = F.col("currency") == F.lit(HOME_CURRENCY)
    rub = F.when(home, F.col("amount").cast("decimal(20,2)")).otherwise(
        F.round(F.col("amount") * F.col("_rate") / F.col("_units"), 2).cast("decimal(20,2)"))
    return (j.withColumn("amount_rub", F.when(F.col("amount").isNotNull() & F.col("currency").isNotNull(), rub))
             .withColumn("rate_date", F.when(~home, F.col("_rate_date")))
             .drop("_day", "_cur", "_day_r", "_rate_date", "_rate", "_units"))


def convert_payments_to_rub(spark: SparkSession, root: str) -> DataFrame:
    """Each current payment in roubles at the rate in force on its day."""
    cur = current(load(spark, root, "payments"), columns=("txn_time", "amount", "currency"))
    out = with_amount_rub(cur, load(spark, root, "fx_rates"))
    return out.select("pay_id", "currency", "amount", "rate_date", "amount_rub")


def fx_daily_filled(spark: SparkSession, root: str) -> DataFrame:
    """A complete daily series of rouble rates per currency up to the last
    activity day; days without publication carry the last published rate."""
    cal = rate_calendar(load(spark, root, "fx_rates"), end=LAST_DAY)
    return cal.select("currency", "day",
                      F.round(F.col("rate") / F.col("units"), 8).cast("decimal(18,8)").alias("rate_per_unit"),
                      "published")


def ok_in_rub(spark: SparkSession, root: str, columns: Sequence[str]) -> DataFrame:
    """Current payments with status ok and their ``amount_rub``."""
    cols = tuple(dict.fromkeys([*columns, "status", "txn_time", "amount", "currency"]))
    cur = current(load(spark, root, "payments"), columns=cols).where(F.col("status") == "ok")
    return with_amount_rub(cur, load(spark, root, "fx_rates"))


def month_of(ts: str) -> F.Column:
    return utc_month(ts)

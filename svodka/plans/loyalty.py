"""How long payers stay with a source, and how many return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from svodka.functions.times import DAY_MICROS, utc_date
from svodka.plans.payments import SPAN_END, current
from svodka.session import work_path
from svodka.sources.tables import load, write_table

SKETCH_BITS = 14
LAPSED_AFTER_DAYS = 90


def payers(payments: DataFrame) -> DataFrame:
    """`source_id`, `party_key` and `txn_time` of current payments with status ok and a known payer."""
    paid = current(payments, columns=("source_id", "ext_party_id", "status", "txn_time"))
    return paid.where("status = 'ok' and party_key != ''").select("source_id", "party_key", "txn_time")


def write_daily_payers(payments: DataFrame, out: str) -> None:
    """Write one summary of the distinct payers of each source and UTC day.

    A summary is a theta sketch of at most 2**`SKETCH_BITS` hashes, whatever the number of payers. Sketches of any days can be
    united and intersected, with errors of about one percent of all payers concerned."""
    days = payers(payments).groupBy("source_id", utc_date("txn_time").alias("day"))
    write_table(days.agg(F.theta_sketch_agg("party_key", SKETCH_BITS).alias("payers")), out)


def payers_of_periods(summaries: DataFrame, period: F.Column) -> DataFrame:
    """For each source and two of its periods: the payers of each, of either and of both, by daily summaries."""
    periods = summaries.groupBy("source_id", period.alias("period")).agg(F.theta_union_agg("payers", SKETCH_BITS).alias("payers"))
    a, b = (periods.select("source_id", F.col("period").alias(f"period_{x}"), F.col("payers").alias(x)) for x in "ab")
    size = F.theta_sketch_estimate
    return a.join(b, "source_id").where("period_a < period_b").select(
        "source_id", "period_a", "period_b", size("a").alias("payers_a"), size("b").alias("payers_b"),
        size(F.theta_union("a", "b", SKETCH_BITS)).alias("either"), size(F.theta_intersection("a", "b")).alias("returning"))


def returning_payers(spark: SparkSession, root: str) -> DataFrame:
    """Store daily summaries of payers, and estimate from them alone how many payers of one month pay in another."""
    out = work_path(spark, "daily_payers")
    write_daily_payers(load(spark, root, "payments"), out)
    found = payers_of_periods(spark.read.parquet(out), F.trunc("day", "month"))
    return found.withColumnsRenamed({"period_a": "month_a", "period_b": "month_b"})


def survival(lives: DataFrame) -> DataFrame:
    """The share of payers of each source that stay longer than `days`, by the product-limit estimate.

    `lives` has `source_id`, the `days` that a payer has stayed, and whether the payer has `lapsed`; all others may stay on.
    The windows run over one row per source and number of days."""
    by_days = lives.groupBy("source_id", "days").agg(F.count("*").alias("n"), F.count_if("lapsed").alias("lapsed"))
    days = Window.partitionBy("source_id").orderBy("days")
    at_risk = by_days.withColumn("at_risk", F.sum("n").over(days.rowsBetween(0, Window.unboundedFollowing))).where("lapsed > 0")
    stay = F.product(1 - F.col("lapsed") / F.col("at_risk")).over(days.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("source_id", "days", "at_risk", "lapsed", stay.alias("survival"))


def payer_survival_curves(spark: SparkSession, root: str, until: str = SPAN_END) -> DataFrame:
    """How long payers stay with each source; those who paid in the last 90 days are still active."""
    spans = payers(load(spark, root, "payments")).groupBy("source_id", "party_key").agg(
        F.unix_micros(F.min("txn_time")).alias("first"), F.unix_micros(F.max("txn_time")).alias("last"))
    end = F.unix_micros(F.lit(f"{until}T00:00:00Z").cast("timestamp"))
    return survival(spans.select("source_id", F.floor((F.col("last") - F.col("first")) / DAY_MICROS).cast("int").alias("days"),
                                 (F.col("last") < end - LAPSED_AFTER_DAYS * DAY_MICROS).alias("lapsed")))

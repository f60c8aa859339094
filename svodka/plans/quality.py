"""Data quality of the landed feeds: rule checks, scorecards, duplicates,
control totals, freshness, lateness and column profiles.

Rule checks are plain column expressions evaluated in one pass; scorecards
sum the rule flags per group in a single aggregation and unpivot the wide
result with ``stack`` instead of aggregating once per rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from svodka.functions.times import utc_month
from svodka.functions.clean import norm_currency, norm_status
from svodka.operators.reports import profile
from svodka.plans.payments import KNOWN_CURRENCIES, KNOWN_STATUSES, SPAN_END, SPAN_START
from svodka.session import checked_broadcast
from svodka.sources.tables import RAW_TABLES, load

# Payment line rules in reporting order.
PAYMENT_RULES = ("amount_null", "amount_zero", "party_missing", "currency_missing", "currency_unknown",
                 "status_unknown", "received_before_txn", "late", "out_of_span", "source_unknown",
                 "refund_sign")
LATE_AFTER = "24 hours"


def payment_rule_checks(lines: DataFrame, active_sources: DataFrame) -> DataFrame:
    """Add one boolean column per rule (true = the line fails it).

    A rule whose inputs are null does not fail, except the rules that are
    about missing values themselves.  ``active_sources`` lists the source ids
    that are registered and active.
    """
    known = active_sources.select(F.col("source_id").alias("_sid"), F.lit(True).alias("_active"))
    j = lines.join(checked_broadcast(known, 100_000), F.col("source_id") == F.col("_sid"), "left")
    amount, ref = F.col("amount"), F.col("ref_pay_id")
    rules: dict[str, Column] = {
        "amount_null": amount.isNull(),
        "amount_zero": amount == 0,
        "party_missing": F.col("ext_party_id").isNull() | (F.trim("ext_party_id") == ""),
        "currency_missing": F.col("currency").isNull(),
        "currency_unknown": ~norm_currency("currency").isin(*KNOWN_CURRENCIES),
        "status_unknown": ~norm_status("status").isin(*KNOWN_STATUSES),
        "received_before_txn": F.col("received_at") < F.col("txn_time"),
        "late": F.col("received_at") > F.col("txn_time") + F.expr(f"interval {LATE_AFTER}"),
        "out_of_span": (F.col("txn_time") < F.lit(f"{SPAN_START}T00:00:00Z").cast("timestamp"))
                       | (F.col("txn_time") >= F.lit(f"{SPAN_END}T00:00:00Z").cast("timestamp")),
        "source_unknown": F.col("_active").isNull(),
        "refund_sign": (ref.isNotNull() & (amount >= 0)) | (ref.isNull() & (amount < 0)),
    }
    flags = [F.coalesce(cond, F.lit(False)).alias(f"_r_{name}") for name, cond in rules.items()]
    return j.select(*lines.columns, *flags)


def failed_rules(flagged: DataFrame, rules=PAYMENT_RULES) -> Column:
    names = [F.when(F.col(f"_r_{r}"), F.lit(r)) for r in rules]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def _active_sources(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "source_systems").where(F.col("active")).select("source_id")


def validate_payments(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct payment line with the list of rules it fails."""
    lines = load(spark, root, "payments").drop("props", "disputed", "channel", "category").dropDuplicates(["pay_id", "rev"])
    flagged = payment_rule_checks(lines, _active_sources(spark, root))
    return flagged.select("pay_id", "rev", failed_rules(flagged).alias("failed"))


def data_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per source, month of arrival and rule: lines, failures and share."""
    lines = load(spark, root, "payments").drop("props", "disputed", "channel", "category").dropDuplicates(["pay_id", "rev"])
    flagged = payment_rule_checks(lines, _active_sources(spark, root))
    batches = load(spark, root, "load_batches").select(F.col("batch_id").alias("_bid")).distinct() \
        .withColumn("_known_batch", F.lit(True))
    flagged = flagged.join(batches, F.col("batch_id") == F.col("_bid"), "left") \
        .withColumn("_r_batch_unknown", F.col("_known_batch").isNull())
    rules = [*PAYMENT_RULES, "batch_unknown"]
    g = (flagged.withColumn("month", utc_month("received_at"))
                .groupBy("source_id", "month")
                .agg(F.count(F.lit(1)).alias("lines"),
                     *[F.count(F.when(F.col(f"_r_{r}"), 1)).alias(f"f_{r}") for r in rules]))
    stack = ", ".join(f"'{r}', f_{r}" for r in rules)
    long = g.select("source_id", "month", "lines", F.expr(f"stack({len(rules)}, {stack}) as (rule, failed)"))
    return long.select("source_id", "month", "rule", "lines", F.col("failed").cast("bigint"),
                       (F.col("failed") / F.col("lines")).cast("double").alias("share"))


def duplicate_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Exactly repeated lines per source and table."""
    def per_source(df: DataFrame, name: str, by_source: bool) -> DataFrame:
        counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        sid = F.col("source_id") if by_source else F.lit(None).cast("int")
        g = counted.withColumn("_sid", sid).groupBy("_sid").agg(
            F.sum("_c").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"), F.max("_c").alias("max_copies"))
        return g.select(F.lit(name).alias("table_name"), F.col("_sid").alias("source_id"),
                        F.col("lines").cast("bigint"), "distinct_lines",
                        (F.col("lines") - F.col("distinct_lines")).cast("bigint").alias("extra_copies"),
                        F.col("max_copies").cast("bigint"))
    parts = [per_source(load(spark, root, "payments"), "payments", True),
             per_source(load(spark, root, "party_records"), "party_records", True),
             per_source(load(spark, root, "fx_rates"), "fx_rates", False)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Declared control totals of each landed file against what landed."""
    pay = (load(spark, root, "payments").groupBy("batch_id")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"))
           .withColumn("target", F.lit("payments")))
    rec = (load(spark, root, "party_records").groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
           .withColumn("amt", F.lit(None).cast("decimal(24,2)")).withColumn("target", F.lit("party_records")))
    chg = (load(spark, root, "party_changes").groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
           .withColumn("amt", F.lit(None).cast("decimal(24,2)")).withColumn("target", F.lit("party_changes")))
    landed = pay.unionByName(rec).unionByName(chg)
    b = load(spark, root, "load_batches")
    j = b.join(landed, ["batch_id", "target"], "left")
    landed_rows = F.coalesce("n", F.lit(0)).cast("bigint")
    landed_amount = F.when(F.col("target") == "payments", F.coalesce("amt", F.lit(0))).cast("decimal(18,2)")
    j = j.withColumn("landed_rows", landed_rows).withColumn("landed_amount", landed_amount)
    rows_ok = F.when(F.col("declared_rows").isNotNull(), F.col("declared_rows") == F.col("landed_rows"))
    amount_ok = F.when(F.col("declared_amount").isNotNull() & F.col("landed_amount").isNotNull(),
                       F.col("declared_amount") == F.col("landed_amount"))
    j = j.withColumn("rows_ok", rows_ok).withColumn("amount_ok", amount_ok)
    state = (F.when(F.lower(F.trim("status")) == "failed", "failed")
              .when((F.col("rows_ok") == F.lit(False)) | (F.col("amount_ok") == F.lit(False)), "mismatch")
              .when(F.col("rows_ok").isNull(), "unchecked").otherwise("ok"))
    return j.select("batch_id", "source_id", "target", "declared_rows", "landed_rows", "declared_amount",
                    "landed_amount", "rows_ok", "amount_ok", state.alias("state"))


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    """How recent and how late each source's data is, per target table."""
    b = load(spark, root, "load_batches")
    src = load(spark, root, "source_systems")
    st = F.lower(F.trim("status"))
    g = b.groupBy("source_id", "target").agg(
        F.max(F.when(st == "ok", F.col("landed_at"))).alias("last_landed_at"),
        F.count(F.lit(1)).alias("n_batches"), F.count(F.when(st == "failed", 1)).alias("n_failed"))
    idle = (src.where(F.col("active")).select("source_id")
               .join(b.select("source_id").distinct(), "source_id", "left_anti")
               .select("source_id", F.lit(None).cast("string").alias("target"),
                       F.lit(None).cast("timestamp").alias("last_landed_at"),
                       F.lit(0).cast("bigint").alias("n_batches"), F.lit(0).cast("bigint").alias("n_failed")))
    latest = b.agg(F.max("landed_at")).first()[0]
    allrows = g.unionByName(idle).withColumn("_latest", F.lit(latest).cast("timestamp"))
    hours = (F.unix_micros("_latest") - F.unix_micros("last_landed_at")) / F.lit(3_600_000_000)
    out = allrows.join(checked_broadcast(src.select("source_id", "code"), 100_000), "source_id", "left")
    return out.select("source_id", "code", "target", "last_landed_at", "n_batches", "n_failed",
                      hours.cast("double").alias("hours_since_last"))


def lag_bucket(lag_us: Column) -> Column:
    h = 3_600_000_000
    return (F.when(lag_us < 0, "early").when(lag_us < h, "under_1h").when(lag_us < 24 * h, "1h_1d")
             .when(lag_us < 7 * 24 * h, "1d_7d").otherwise("over_7d"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """How late payment lines arrive, per source, month and lag bucket."""
    lines = load(spark, root, "payments").select("pay_id", "rev", "source_id", "txn_time", "received_at") \
        .dropDuplicates(["pay_id", "rev"])
    lag = F.unix_micros("received_at") - F.unix_micros("txn_time")
    g = (lines.withColumn("_lag", lag).withColumn("bucket", lag_bucket(F.col("_lag")))
              .withColumn("month", utc_month("txn_time"))
              .groupBy("source_id", "month", "bucket")
              .agg(F.count(F.lit(1)).alias("lines"), F.max("_lag").alias("_max")))
    return g.select("source_id", "month", "bucket", "lines",
                    (F.col("_max") / F.lit(3_600_000_000)).cast("double").alias("max_lag_hours"))


# Long free-text columns that get no extremes in profiles.
LONG_TEXT_COLUMNS = ("html", "props")


def profile_tables(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of every raw table, duplicates included."""
    out = None
    for name in RAW_TABLES:
        p = profile(load(spark, root, name), name, no_extremes=LONG_TEXT_COLUMNS)
        out = p if out is None else out.unionByName(p)
    return out

"""Storing payments so that filters on different columns each read few files.

Files sorted by one column help only filters on that column. Here each column's values are ranked into ranges with
equally many payments, and the bits of the ranks are interleaved, the first bits of all columns first. Payments that
are near in this order are near in every column, so each of the files, which are ranges of the order, spans little of each.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from svodka.functions.times import utc_date
from svodka.plans.payments import current_payments
from svodka.session import work_path

FILES = 64
RANK_BITS = 4
SAMPLE_ROWS = 20_000
DAY, PAYING_SOURCE, LARGE_AMOUNT = "2025-12-30", 4, 50_000
PAYER = ("source_id", "party_key")


def interleaved(ranks: Sequence[Column], bits: int = RANK_BITS) -> Column:
    """One number from the bits of several ranks, first bits first."""
    place, total = bits * len(ranks), F.lit(0)
    for bit in reversed(range(bits)):
        for rank in ranks:
            place -= 1
            total = total + F.shiftleft(F.shiftright(rank, bit).bitwiseAND(F.lit(1)), place)
    return total


def place_among(rows: DataFrame, columns: dict[str, Column], bits: int = RANK_BITS) -> Column:
    """The place of a row in the interleaved order of `columns`, whose ranges are cut by a sample of about `SAMPLE_ROWS` rows.

    The sample affects only how evenly files are filled and how many a filter reads."""
    values = rows.select(*[value.alias(name) for name, value in columns.items()])
    share = min(1.0, SAMPLE_ROWS / max(rows.count(), 1))
    sample = values.sample(share, seed=1).limit(2 * SAMPLE_ROWS).collect()
    ranks = []
    for name, value in columns.items():
        known = sorted(row[name] for row in sample if row[name] is not None)
        cuts = sorted({known[len(known) * i // 2**bits] for i in range(1, 2**bits)}) if known else []
        # a value that fills several ranges gets the middle one, so ranks stay spread out
        steps = [bisect_left(known, cut) * 2**bits // len(known) for cut in cuts]
        rank = F.lit(0)
        for cut, step in zip(cuts, steps, strict=True):
            rank = F.when(value >= F.lit(cut), F.lit(max(step, 1))).otherwise(rank)
        ranks.append(rank)
    return interleaved(ranks, bits)


def write_for_filters(payments: DataFrame, out: str, files: int = FILES) -> None:
    """Write current payments into ``files`` files that filters on day, payer or amount can mostly skip."""
    payer = F.concat_ws(":", F.lpad(F.col("source_id").cast("string"), 10, "0"), "party_key")
    columns = {"day": utc_date("txn_time"), "payer": payer, "amount": F.col("amount")}
    placed = payments.withColumn("_place", place_among(payments, columns))
    placed.repartitionByRange(files, "_place", "pay_id").drop("_place").write.parquet(out)


def files_read(table: DataFrame, filters: dict[str, tuple[dict[str, Column], dict[str, tuple]]]) -> dict[str, int]:
    """How many files of a written table each filter has to read, by the least and greatest values of their columns.

    A filter is a pair: the columns that it looks at, and the least and greatest value that it asks of each (None: any)."""
    allowed = []
    for name, (columns, wanted) in filters.items():
        match = F.lit(True)
        for column, value in columns.items():
            low, high = wanted[column]
            if low is not None:
                match = match & (F.max(value) >= F.lit(low))
            if high is not None:
                match = match & (F.min(value) <= F.lit(high))
        allowed.append(F.coalesce(match, F.lit(False)).alias(name))
    files = table.groupBy(F.col("_metadata.file_path").alias("_file")).agg(*allowed)
    return files.agg(*[F.count_if(name).alias(name) for name in filters]).first().asDict()


def payments_filter_layout(spark: SparkSession, root: str) -> DataFrame:
    """Store current payments for filters on day, payer or amount, and show how many files each reads against a random order."""
    base = work_path(spark, "payments_layout")
    current_payments(spark, root).write.parquet(f"{base}/current")
    payments = spark.read.parquet(f"{base}/current")
    payments.repartition(FILES, F.xxhash64("pay_id")).write.parquet(f"{base}/random")
    write_for_filters(payments, f"{base}/payments")

    paying = payments.where((F.col("source_id") == PAYING_SOURCE) & (F.col("party_key") != ""))
    top = paying.groupBy("party_key").count().orderBy(F.desc("count"), "party_key").first()
    payer = top["party_key"] if top else ""
    filters = {
        "day": ({"day": utc_date("txn_time").cast("string")}, {"day": (DAY, DAY)}),
        "payer": ({name: F.col(name) for name in PAYER}, {"source_id": (PAYING_SOURCE, PAYING_SOURCE), "party_key": (payer, payer)}),
        "amount": ({"amount": F.col("amount")}, {"amount": (LARGE_AMOUNT, None)}),
    }
    matches = {"day": utc_date("txn_time").cast("string") == DAY, "payer": (F.col("source_id") == PAYING_SOURCE) & (F.col("party_key") == payer) & (F.col("party_key") != ""),
               "amount": F.col("amount") >= LARGE_AMOUNT}
    before, after = (files_read(spark.read.parquet(f"{base}/{name}"), filters) for name in ("random", "payments"))
    written = spark.read.parquet(f"{base}/payments")
    sums = written.agg(*[F.struct(F.count_if(match), F.coalesce(F.sum(F.when(match, F.col("amount"))), F.lit(0))).alias(name)
                         for name, match in matches.items()]).first()
    rows = [(name, *sums[name], before[name], after[name]) for name in filters]
    return spark.createDataFrame(rows, "filter string, n_rows long, amount_sum decimal(24,2), files_before int, files_after int")

"""Dates on which a source's usual daily turnover shifted."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from svodka.functions.times import utc_date
from svodka.operators.segmentation import best_segments
from svodka.plans.payments import LAST_DAY, SPAN_START, ok_in_rub
from svodka.plans.turnover import turnover_sum

LEAST_DAYS = 7


def daily_turnover(spark: SparkSession, root: str, first: str = SPAN_START, last: str = LAST_DAY) -> DataFrame:
    """`source_id`, `day` and `turnover` in roubles, null where there is no payment's amount, for days with a payment."""
    paid = ok_in_rub(spark, root, ["source_id"]).withColumn("day", utc_date("txn_time")).where(F.col("day").between(first, last))
    return paid.groupBy("source_id", "day").agg(turnover_sum().alias("turnover"))


def level_changes(daily: DataFrame, first: str, last: str, least: int = LEAST_DAYS) -> DataFrame:
    """The segments of steady turnover of each source from `first` to `last`; days that `daily` lacks count as zero.

    A source's series has one value a day, so it is small whatever the number of payments."""
    start = dt.date.fromisoformat(first)
    n = (dt.date.fromisoformat(last) - start).days + 1

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source, days in zip(batch["source_id"], batch["days"], strict=True):
                kopecks = [0] * n
                for day in days:
                    kopecks[(day["day"] - start).days] = int((day["turnover"] or 0) * 100)
                starts = best_segments(kopecks, least)
                ends = [*starts[1:], n]
                means = [sum(kopecks[a:b]) / (b - a) / 100 for a, b in zip(starts, ends, strict=True)]
                yield pd.DataFrame({
                    "source_id": source, "segment_start": [start + dt.timedelta(int(a)) for a in starts],
                    "segment_end": [start + dt.timedelta(int(b) - 1) for b in ends], "n_days": [b - a for a, b in zip(starts, ends, strict=True)],
                    "mean_turnover": means, "change": [None, *(b - a for a, b in zip(means, means[1:]))]})

    series = daily.groupBy("source_id").agg(F.collect_list(F.struct("day", "turnover")).alias("days"))
    return series.mapInPandas(segments, "source_id int, segment_start date, segment_end date, n_days int, mean_turnover double, change double")


def turnover_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Each source's segments of steady daily turnover over the business span, with the change from one to the next."""
    return level_changes(daily_turnover(spark, root), SPAN_START, LAST_DAY)

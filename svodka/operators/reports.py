"""Reporting operators: grouped summaries with subtotals, cross tables,
per-group rankings, period trends, distribution statistics, event-time
windows and column profiles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from svodka.operators.sequence import running_totals


def summarize(df: DataFrame, by: Sequence[str], measures: Sequence[Column],
              grouping_sets: Sequence[Sequence[str]] | None = None,
              gid_name: str = "grouping_id") -> DataFrame:
    """Grouped measures, with optional subtotal levels.

    ``grouping_sets`` lists the key subsets to total over (all of ``by`` is
    the detail level).  The grouping id has one bit per column of ``by``
    (first column = highest bit) set where that column is aggregated away,
    so a subtotal is never confused with a real null key.
    """
    if grouping_sets is None:
        return df.groupBy(*by).agg(*measures)
    sets = [[F.col(c) for c in s] for s in grouping_sets]
    return df.groupingSets(sets, *by).agg(*measures, F.grouping_id(*by).cast("int").alias(gid_name))


def cube_report(df: DataFrame, by: Sequence[str], measures: Sequence[Column],
                gid_name: str = "grouping_id") -> DataFrame:
    """Measures over every subset of ``by`` with a grouping id."""
    return df.cube(*by).agg(*measures, F.grouping_id(*by).cast("int").alias(gid_name))


def pivot_report(df: DataFrame, rows: Sequence[str], col: str | Column, values: Sequence[str],
                 measure: Column, names: Sequence[str] | None = None) -> DataFrame:
    """Cross-tabulate ``measure`` over an explicit value list; empty cells
    stay null.  An explicit list avoids the extra job that discovers values."""
    pcol = F.col(col) if isinstance(col, str) else col
    out = df.withColumn("_pivot", pcol).groupBy(*rows).pivot("_pivot", list(values)).agg(measure)
    if names:
        for v, n in zip(values, names):
            out = out.withColumnRenamed(v, n)
    return out


def top_k(df: DataFrame, by: Sequence[str], order_by: Sequence[Column], k: int,
          rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows per group under a total order (1-based rank).

    Spark plans a per-partition group limit before the shuffle
    (``WindowGroupLimit``), so a huge group sends only ``k`` rows per task.
    """
    if not by:
        return df.orderBy(*order_by).limit(k)
    w = Window.partitionBy(*by).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def trend(series: DataFrame, by: Sequence[str], period: str, value: str, n: int,
          running_type: str | None = None) -> DataFrame:
    """Per-period change, running total and ``n``-period moving average of a
    complete (gap-filled) series.  Windows run per key over its periods, so
    their size is the number of periods, not the number of events."""
    w = Window.partitionBy(*by).orderBy(period)
    running = F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0))
    if running_type:
        running = running.cast(running_type)
    return (series
            .withColumn("change", F.col(value) - F.lag(value).over(w))
            .withColumn("running_total", running)
            .withColumn(f"avg{n}", F.avg(F.col(value).cast("double")).over(w.rowsBetween(-(n - 1), 0))))


def fill_periods(keys: DataFrame, start: str, end: str, step: str, name: str) -> DataFrame:
    """Every key of ``keys`` crossed with each period from ``start`` to
    ``end`` (inclusive) generated in-row with ``sequence``, so no cross join
    with a calendar table is needed."""
    seq = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr(f"interval {step}"))
    return keys.select("*", F.explode(seq).alias(name))


def quantiles(df: DataFrame, by: Sequence[str], x: str, shares: Sequence[float]) -> DataFrame:
    """Exact quantiles ``q0``, ``q1``, ... of ``x`` per group, interpolated
    linearly between order statistics; rows without ``x`` do not count.

    Equal values are counted first.  Running counts over value ranges then
    tell which values hold the wanted places, so a group with very many
    different values is shared by many tasks.
    """
    # a struct is never null itself, so groups with null keys survive the joins
    grouped = df.where(F.col(x).isNotNull()).select(F.struct(*by).alias("_group"), F.col(x).alias("_x"))
    counted = grouped.groupBy("_group", "_x").agg(F.count(F.lit(1)).alias("_n"))
    value = F.col("_x").cast("double")
    value_range = F.floor(8 * F.signum(value) * F.log2(1 + F.abs(value))).cast("bigint")
    placed = running_totals(counted, ["_group"], ["_x"], value_range, {"_upto": F.col("_n")}, seq_name="_seq")
    joined = placed.join(counted.groupBy("_group").agg(F.sum("_n").alias("_all")), "_group")
    picks = []
    for i, share in enumerate(shares):
        place = (F.col("_all") - 1) * F.lit(share)
        for name, at in (("lo", F.floor(place)), ("hi", F.ceil(place))):
            picks.append(F.max(F.when((at < F.col("_upto")) & (at >= F.col("_upto") - F.col("_n")), value)).alias(f"_{name}{i}"))
        picks.append(F.max(place - F.floor(place)).alias(f"_part{i}"))
    found = joined.groupBy("_group").agg(*picks)
    return found.select("_group.*", *[(F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_part{i}")).alias(f"q{i}")
                                      for i in range(len(shares))])


def describe_groups(df: DataFrame, by: Sequence[str], x: str, y: str | None = None) -> DataFrame:
    """Count, mean, sample deviation, exact quartiles and, with ``y``, the
    Pearson correlation of x and y.  What is undefined is null: the deviation
    of one row, the correlation with a constant."""
    xd = F.col(x).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(xd).alias("mean"),
            F.when(F.count(xd) >= 2, F.stddev_samp(xd)).alias("stddev")]
    if y is not None:
        yd = F.when(xd.isNotNull(), F.col(y).cast("double"))
        both = F.when(yd.isNotNull(), xd)
        aggs.append(F.try_divide(F.covar_pop(both, yd), F.stddev_pop(both) * F.stddev_pop(yd)).alias("corr"))
    stats = df.groupBy(*by).agg(*aggs)
    quartiles = quantiles(df, by, x, (0.25, 0.5, 0.75)).select(
        *[F.col(c).alias(f"_{c}") for c in by], F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    same_group = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]
    return stats.join(quartiles, same_group, "left").drop(*[f"_{c}" for c in by])


def window_metrics(df: DataFrame, by: Sequence[str], ts: str, size: str,
                   measures: Sequence[Column], delay: str | None = None) -> DataFrame:
    """Measures per tumbling ``[start, end)`` event-time window.  On a stream,
    ``delay`` sets the watermark that closes windows and bounds state."""
    if delay is not None:
        df = df.withWatermark(ts, delay)
    out = df.groupBy(*by, F.window(ts, size).alias("_w")).agg(*measures)
    return out.select(*by, F.col("_w.start").alias("window_start"),
                      F.col("_w.end").alias("window_end"),
                      *[c for c in out.columns if c not in (*by, "_w")])


def profile(df: DataFrame, table_name: str, no_extremes: Sequence[str] = (),
            extra_skip_types: Sequence[str] = ("boolean", "binary")) -> DataFrame:
    """One row per column: rows, nulls, exact distinct values, minimum and
    maximum as text in the column's own order, and blank strings.

    Each column is read on its own and counted by value first, so that only
    its distinct values are shuffled and never whole rows; all the figures
    follow from these counts.
    """
    def column(field: T.StructField) -> DataFrame:
        kind = field.dataType.simpleString()
        values = df.select(F.col(f"`{field.name}`").alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
        v, no_text = F.col("v"), F.lit(None).cast("string")
        extremes = field.name not in no_extremes and kind not in extra_skip_types
        blank = F.sum(F.when(F.trim(v) == "", F.col("n")).otherwise(0)) if kind == "string" else F.lit(None)
        return values.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
            F.count(v).alias("distinct_values"), (F.min(v).cast("string") if extremes else no_text).alias("min_value"),
            (F.max(v).cast("string") if extremes else no_text).alias("max_value"), blank.cast("bigint").alias("blank"),
        ).select(F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"), "*")

    return reduce(DataFrame.unionByName, map(column, df.schema.fields))


def shares(df: DataFrame, part: str, by: Sequence[str], name: str = "share") -> DataFrame:
    """``part`` divided by its total over ``by`` (null when the total is 0)."""
    total = F.sum(part).over(Window.partitionBy(*by))
    return df.withColumn(name, F.try_divide(F.col(part).cast("double"), total.cast("double")))


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    for a, b in mapping.items():
        df = df.withColumnRenamed(a, b)
    return df

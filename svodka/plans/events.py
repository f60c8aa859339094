"""How visitors go from views to purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from svodka.sources.tables import load

HOURS = 24


def funnel(events: DataFrame, hours: int = HOURS) -> DataFrame:
    """Per day of `ts`: views, how many led to a later click and then to a purchase within `hours`, and how fast.

    A view looks at most `hours` ahead, so events are cut into stretches of that length, and clicks and purchases also
    count for the stretch before theirs. A very busy user is thus shared by many tasks. In reverse order of time, the
    last purchase before a click is the next one after it, and likewise the last click before a view, which
    carries its purchase along."""
    reach = hours * 3_600_000_000
    lines = events.where("ts is not null and user_id is not null and event_type is not null").distinct()
    lines = lines.where(F.col("event_type").isin("view", "click", "purchase")).select(
        "user_id", "event_type", F.to_date("ts").alias("day"),
        F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ts").cast("timestamp_ntz")).alias("time"))
    own = F.floor(F.col("time") / F.lit(reach))
    is_view, is_click, is_purchase = (F.col("event_type") == kind for kind in ("view", "click", "purchase"))
    placed = lines.select("*", F.explode(F.when(is_view, F.array(own)).otherwise(F.array(own, own - 1))).alias("stretch"))
    later = Window.partitionBy("user_id", "stretch").orderBy(-F.col("time")).rangeBetween(Window.unboundedPreceding, -1)
    steps = placed.withColumn("purchase", F.last(F.when(is_purchase, F.col("time")), ignorenulls=True).over(later))
    steps = steps.withColumn("click", F.last(F.when(is_click, F.struct("time", "purchase")), ignorenulls=True).over(later)).where(is_view)
    in_time = lambda time: F.coalesce(time - F.col("time") <= reach, F.lit(False))
    views = steps.select("day", "user_id", in_time(F.col("click.time")).alias("clicked"), in_time(F.col("click.purchase")).alias("bought"),
                         ((F.col("click.purchase") - F.col("time")) / 3_600_000_000).alias("hours"))
    return views.groupBy("day").agg(
        F.count("*").alias("views"), F.count_if("clicked").alias("clicked"), F.count_if("bought").alias("bought"),
        F.count_distinct(F.when(F.col("bought"), F.col("user_id"))).alias("buyers"), F.avg(F.when(F.col("bought"), F.col("hours"))).alias("avg_hours"))


def event_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Views, clicks and purchases within 24 hours, per day of the view."""
    return funnel(load(spark, root, "events"))

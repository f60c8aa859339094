"""What was known about parties at any time, unaffected by later corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from svodka.functions.clean import clean_city, clean_phone, norm_op, party_key
from svodka.operators.bitemporal import known_history
from svodka.plans.parties import CHANGE_OPS
from svodka.session import work_path
from svodka.sources.tables import load, write_table

STATE_COLUMNS = ("source_id", "party_key", "city", "phone", "valid_from", "valid_to", "known_from", "known_to")


def party_lines(records: DataFrame, changes: DataFrame, batches: DataFrame) -> DataFrame:
    """Master records and changes as lines of city and phone, each known since its file landed.

    A line of a file that isn't in `batches` counts as known since its own time."""
    attributes = (F.col("source_id"), party_key("ext_id").alias("party_key"), clean_city("city").alias("city"),
                  clean_phone("phone").alias("phone"), F.col("version"), F.col("batch_id"))
    lines = records.select(*attributes, F.col("updated_at").alias("time"), F.lit(None).cast("long").alias("change_id"), F.lit(False).alias("deleted"))
    op = norm_op("op")
    lines = lines.unionByName(changes.where(op.isin(*CHANGE_OPS)).select(
        *attributes, F.col("changed_at").alias("time"), "change_id", (op == "D").alias("deleted")))
    landed = batches.select("batch_id", "landed_at").distinct()
    return lines.join(landed, "batch_id", "left").withColumn("known_at", F.coalesce("landed_at", "time"))


def write_party_knowledge(spark: SparkSession, root: str, out: str) -> None:
    """Write every party's city and phone for any pair of dates: when they were valid, and when that was known.

    `svodka.operators.bitemporal.as_known` reads one such pair from the table."""
    lines = party_lines(*(load(spark, root, name) for name in ("party_records", "party_changes", "load_batches")))
    rank = [F.col(name).asc_nulls_first() for name in ("version", "change_id", "time", "batch_id", "city", "phone")]
    history = known_history(lines, ["source_id", "party_key"], ["city", "phone"], rank, "time", "known_at", "deleted")
    write_table(history.select(*STATE_COLUMNS), out)


def party_state_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Write the table of what was known about each party, and return it as written."""
    out = work_path(spark, "party_knowledge")
    write_party_knowledge(spark, root, out)
    return spark.read.parquet(out)

"""Removing the personal data of parties that were deleted at their source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from svodka.functions.clean import norm_op, party_key
from svodka.operators.dedup import latest_per_key
from svodka.plans.parties import CHANGE_OPS
from svodka.session import checked_broadcast, cut_lineage, work_path
from svodka.sources.tables import load, table_path, write_table

# The columns of each table that name a party: its source and the source's key.
PARTY_COLUMNS = {
    "party_records": [("source_id", "ext_id")],
    "party_changes": [("source_id", "ext_id")],
    "match_labels": [("source_a", "ext_id_a"), ("source_b", "ext_id_b")],
    "payments": [("source_id", "ext_party_id")],
}
# Payments stay for their totals; these columns tell who paid.
PERSONAL_PAYMENT_COLUMNS = ("ext_party_id", "props")


def deleted_parties(records: DataFrame, changes: DataFrame) -> DataFrame:
    """`source_id` and `party_key` of the parties whose latest version is a delete; at equal version a change beats a record."""
    key = party_key("ext_id").alias("party_key")
    lines = records.select("source_id", key, "version", F.lit(None).cast("long").alias("change_id"), F.lit(None).cast("string").alias("op"))
    lines = lines.unionByName(changes.select("source_id", key, "version", "change_id", norm_op("op").alias("op")).where(F.col("op").isin(*CHANGE_OPS)))
    return latest_per_key(lines, ["source_id", "party_key"], ["version", "change_id"]).where("op = 'D'").select("source_id", "party_key")


def with_mark(table: DataFrame, name: str, deleted: DataFrame) -> DataFrame:
    """The lines of a table with `_deleted`: whether one of the parties that they name is deleted.

    The deleted parties go to every task unless there are very many, so that the lines stay where they are."""
    deleted = checked_broadcast(deleted)
    marked = table.withColumn("_deleted", F.lit(False))
    for source, ext_id in PARTY_COLUMNS[name]:
        keys = deleted.select(F.col("source_id").alias("_source"), F.col("party_key").alias("_key"), F.lit(True).alias("_found"))
        marked = marked.join(keys, (F.col(source) == F.col("_source")) & (party_key(ext_id) == F.col("_key")), "left")
        marked = marked.withColumn("_deleted", F.col("_deleted") | F.col("_found").isNotNull()).drop("_source", "_key", "_found")
    return marked


def erase(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write all tables that name parties below the new folder ``out``, without the data of deleted ones; returns counts of lines.

    Fails if a written line still names a deleted party."""
    deleted = cut_lineage(deleted_parties(load(spark, root, "party_records"), load(spark, root, "party_changes")))
    counts = []
    for name in PARTY_COLUMNS:
        table = load(spark, root, name)
        marked = with_mark(table, name, deleted)
        if name == "payments":
            kept = marked.withColumns({c: F.when(~F.col("_deleted"), F.col(c)) for c in PERSONAL_PAYMENT_COLUMNS})
        else:
            kept = marked.where(~F.col("_deleted"))
        write_table(kept.select(*table.columns), table_path(out, name))
        written = load(spark, out, name)
        if with_mark(written, name, deleted).where("_deleted").take(1):
            raise RuntimeError(f"{name} still names a deleted party")
        changed = marked.where("_deleted").count() if name == "payments" else 0
        counts.append((name, table.count(), written.count(), changed))
    return spark.createDataFrame(counts, "table_name string, lines_before long, lines_after long, lines_changed long")


def erase_deleted_parties(spark: SparkSession, root: str) -> DataFrame:
    """Write the tables anew without the data of deleted parties, and count what was removed and changed."""
    return erase(spark, root, work_path(spark, "erased"))

"""Continuous merge of the party change feed into the current party table.

The table starts as the exported snapshot. Changes are merged by (source_id, party_key) with the rule of
the batch merge: greatest version wins, a change beats the snapshot at equal version, the greatest
change_id wins among changes. Deleted keys stay with their version, so a stale change arriving later
still loses, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from svodka.plans.parties import CHANGE_OPS, clean_changes
from svodka.sources.tables import SCHEMAS, has_partitions, read_stream
from svodka.streaming.keyed import merge_batch, read_keyed

KEYS = ("source_id", "party_key")
VALUES = ("full_name", "email", "phone", "city", "balance", "version")
SNAPSHOT_BATCH = -1


def apply_changes_stream(spark: SparkSession, snapshot: DataFrame, landing: str, table: str,
                         checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Apply all landed change files not yet processed and return the
    current table (deleted keys removed)."""
    if not has_partitions(spark, table):
        merge_batch(snapshot.select(*KEYS, *VALUES, F.lit(0).alias("_src"), F.lit(None).cast("bigint").alias("_change"),
                                    F.lit(False).alias("_deleted")), table, SNAPSHOT_BATCH)

    def merge(batch: DataFrame, number: int) -> None:
        changes = clean_changes(batch).where(F.col("op").isin(*CHANGE_OPS))
        merge_batch(changes.select(*KEYS, *VALUES, F.lit(1).alias("_src"), F.col("change_id").alias("_change"),
                                   (F.col("op") == "D").alias("_deleted")), table, number)

    stream = read_stream(spark, landing, "parquet", SCHEMAS["party_changes"], max_files_per_trigger=max_files)
    stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return read_keyed(spark, table, KEYS, ["version", "_src", "_change"]).where(~F.col("_deleted")).select(*KEYS, *VALUES)

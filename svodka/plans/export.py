"""Publishing the consolidated tables for downstream users.

Each table is written as Parquet under one lasting folder, partitioned where
readers filter (payments by transaction day, parties by source, rates by
currency). A later run into the same folder rewrites only the partitions
whose rows changed; the small tables without partitions are replaced whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from svodka.functions.times import utc_date
from svodka.plans import parties, payments, turnover
from svodka.session import shared_dir
from svodka.sources.tables import replace_partitions, write_table


def consolidated_tables(spark: SparkSession, root: str) -> dict[str, tuple[DataFrame, str | None]]:
    """The published tables with their partition columns."""
    cur = payments.current_payments(spark, root).withColumn("txn_date", utc_date("txn_time"))
    snap = parties.party_snapshot(spark, root)
    return {
        "payments_current": (cur, "txn_date"),
        "party_state": (parties.apply_party_changes(spark, root), "source_id"),
        "golden_parties": (parties.golden_of(snap, parties.resolve(snap)), None),
        "fx_daily": (payments.fx_daily_filled(spark, root), "currency"),
        "turnover_by_source_month": (turnover.turnover_by_source_month(spark, root), None),
    }


def export(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Publish every consolidated table below ``out``. Returns a manifest: table, path, partition column, how many
    partitions this run wrote (null for tables without partitions) and the rows that the table now has."""
    manifest = []
    for name, (df, partition) in consolidated_tables(spark, root).items():
        path, written = os.path.join(out, name), None
        if partition:
            written = replace_partitions(df, path, partition)
        else:
            write_table(df, path)
        manifest.append((name, path, partition, written, spark.read.parquet(path).count()))
    return spark.createDataFrame(manifest, "table_name string, path string, partitioned_by string, partitions_written long, rows long")


def export_consolidated_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish the consolidated tables into the shared area; runs of one session share the folder."""
    return export(spark, root, os.path.join(shared_dir(spark), "published"))

"""Session construction and shared locations.

Jobs that write intermediate tables or checkpoints put them below the
folder the cluster names in ``spark.checkpoint.dir``, which must be a shared
file system on a real cluster.  A session built here only sets that folder
when nothing else has.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "svodka",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings every job in this library assumes."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin UTC and make sure a checkpoint folder exists for lineage cuts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; a fresh local one only when unset and
    everything runs in one process."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="svodka-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one run."""
    base = shared_dir(spark)
    return os.path.join(base, "svodka", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder so later plans start there.

    Used by iterative jobs (graph components, page rank) whose plans would
    otherwise grow with every round and be recomputed after a lost executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


ARROW_BATCH_BYTES = 4 << 20
_BATCH_ROWS, _BATCH_BYTES = "spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.execution.arrow.maxBytesPerBatch"


def set_arrow_batches(spark: SparkSession, rows: int) -> None:
    """From now on, Arrow batches have at most ``rows`` rows and about ``ARROW_BATCH_BYTES`` bytes."""
    spark.conf.set(_BATCH_ROWS, rows)
    spark.conf.set(_BATCH_BYTES, ARROW_BATCH_BYTES)


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Run what is computed inside with Arrow batches of at most ``rows`` rows.

    Rows with long texts need smaller batches than Spark's default, or a few
    of them fill a Python worker.  Only jobs that run inside are affected, not
    those of DataFrames that are used later."""
    before = {key: spark.conf.get(key) for key in (_BATCH_ROWS, _BATCH_BYTES)}
    set_arrow_batches(spark, rows)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def checked_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``df`` only after proving it holds at most ``max_rows`` rows.

    Dimension tables of a fixed size (source systems, currency calendars) are
    broadcast so the large fact side is never shuffled for them; anything that
    turns out larger falls back to a shuffled join chosen by Spark.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df

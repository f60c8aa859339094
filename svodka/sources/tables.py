"""Typed access to the raw tables and generic table readers and writers.

Raw tables land as one Parquet dataset each below a root folder
(``<root>/<name>.parquet``).  Text formats and streams carry no reliable
schema of their own, so every raw table also has an explicit schema here and
readers of CSV, JSON, XML and file streams always pass it.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from svodka.session import cut_lineage, work_path

TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "source_systems": T.StructType([
        T.StructField("source_id", T.IntegerType()),
        T.StructField("code", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("tz", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("started_on", T.DateType()),
    ]),
    "fx_rates": T.StructType([
        T.StructField("rate_date", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("units", T.IntegerType()),
        T.StructField("rate", T.DecimalType(18, 6)),
    ]),
    "party_records": T.StructType([
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_id", T.IntegerType()),
        T.StructField("ext_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("tax_no", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("balance_text", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("updated_at", TS),
    ]),
    "party_changes": T.StructType([
        T.StructField("change_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_id", T.IntegerType()),
        T.StructField("ext_id", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", TS),
        T.StructField("full_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("balance", T.DecimalType(14, 2)),
    ]),
    "payments": T.StructType([
        T.StructField("pay_id", T.LongType()),
        T.StructField("rev", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_id", T.IntegerType()),
        T.StructField("ext_party_id", T.StringType()),
        T.StructField("txn_time", TS),
        T.StructField("received_at", TS),
        T.StructField("amount", T.DecimalType(14, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("ref_pay_id", T.LongType()),
        T.StructField("props", T.StringType()),
        T.StructField("disputed", T.BooleanType()),
    ]),
    "crawl_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("source_id", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", TS),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]),
    "match_labels": T.StructType([
        T.StructField("label_id", T.LongType()),
        T.StructField("source_a", T.IntegerType()),
        T.StructField("ext_id_a", T.StringType()),
        T.StructField("source_b", T.IntegerType()),
        T.StructField("ext_id_b", T.StringType()),
        T.StructField("same_party", T.BooleanType()),
        T.StructField("labeled_at", TS),
        T.StructField("labeler", T.StringType()),
    ]),
    "load_batches": T.StructType([
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_id", T.IntegerType()),
        T.StructField("target", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", TS),
        T.StructField("declared_rows", T.LongType()),
        T.StructField("declared_amount", T.DecimalType(18, 2)),
        T.StructField("status", T.StringType()),
    ]),
}

RAW_TABLES = tuple(SCHEMAS)

# Timestamp layout used for text round trips; keeps microseconds exact.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TEXT_TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

TEXT_FORMATS = ("csv", "json", "xml")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` below ``root`` (Parquet carries its schema)."""
    return spark.read.parquet(table_path(root, name))


def _text_options(fmt: str) -> dict[str, str]:
    opts = {"timestampFormat": TEXT_TIMESTAMP_FORMAT,
            "timestampNTZFormat": TEXT_TIMESTAMP_NTZ_FORMAT}
    if fmt == "csv":
        opts.update(header="true", escape='"', multiLine="true")
    if fmt == "xml":
        opts.update(rowTag="row")
    return opts


def read_table(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType | None = None, **options: str) -> DataFrame:
    """Load a table in Parquet, ORC, CSV, JSON or XML.

    Text formats must be given a schema: inferring one reads the data twice
    and guesses types that change from file to file.
    """
    fmt = fmt.lower()
    reader = spark.read.format(fmt)
    if fmt in TEXT_FORMATS:
        if schema is None:
            raise ValueError(f"reading {fmt} needs an explicit schema")
        reader = reader.options(**_text_options(fmt))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.options(**options).load(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: Iterable[str] = (), mode: str = "overwrite",
                **options: str) -> None:
    """Write a table; a partitioned overwrite replaces only the partitions
    present in ``df`` (dynamic partition overwrite), leaving the others."""
    fmt = fmt.lower()
    parts = list(partition_by)
    writer = df.write.format(fmt).mode(mode)
    if fmt in TEXT_FORMATS:
        writer = writer.options(**_text_options(fmt))
    if parts:
        writer = writer.partitionBy(*parts).option("partitionOverwriteMode", "dynamic")
    writer.options(**options).save(path)


def has_partitions(spark: SparkSession, path: str) -> bool:
    """Whether a partitioned table at ``path`` has been written to."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(hadoop_path) and any(status.isDirectory() for status in files.listStatus(hadoop_path))


def replace_partitions(df: DataFrame, path: str, partition: str, covers: DataFrame | None = None) -> int:
    """Bring the Parquet table at ``path`` to the rows of ``df``; returns how many partitions had to be written.

    ``covers`` lists the values of ``partition`` that ``df`` speaks for; without it, ``df`` is the whole table. Partitions that
    already hold the same rows are left alone, so that readers and backups see only real changes. A partition that has no rows
    any more is overwritten with an empty one; a partitioned overwrite alone would leave it as it was. Partition values are
    dates, numbers or plain codes.

    The rows are first kept as Parquet in the shared folder, already gathered by partition, so that they are computed and
    shuffled once."""
    spark, columns = df.sparkSession, [F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema]
    kept = work_path(spark, "replaced")
    write_table(df.hint("rebalance", partition), kept)
    df = spark.read.schema(df.schema).parquet(kept)
    stored = (spark.read.parquet(path) if has_partitions(spark, path) else df.limit(0)).select(columns)
    if covers is not None:
        covered = covers.select(F.col(partition).alias("_covered")).distinct()
        stored = stored.join(covered, F.col(partition).eqNullSafe(F.col("_covered")), "left_semi")

    def digests(rows: DataFrame, name: str) -> DataFrame:
        row = F.xxhash64(*df.columns)
        return rows.groupBy(F.col(partition).alias(f"{name}_value")).agg(
            F.struct(F.count(F.lit(1)).alias("n"), F.bit_xor(row).alias("mixed"), F.sum(F.shiftright(row, 32)).alias("sum")).alias(name))

    changed = cut_lineage(digests(df, "new").join(digests(stored, "old"), F.col("new_value").eqNullSafe(F.col("old_value")), "full")
                          .where(~F.col("new").eqNullSafe(F.col("old"))))
    rewritten = changed.where("new is not null").select("new_value")
    write_table(df.join(F.broadcast(rewritten), F.col(partition).eqNullSafe(F.col("new_value")), "left_semi"), path, partition_by=[partition])
    no_rows = spark.createDataFrame([], T.StructType([f for f in df.schema if f.name != partition]))
    emptied = changed.where("new is null").select(F.coalesce(F.col("old_value").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))
    for value, in emptied.toLocalIterator():
        write_table(no_rows, os.path.join(path, f"{partition}={value}"))
    return changed.count()


def read_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                schema: T.StructType | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream that picks up only files it has not seen yet.

    Which files were consumed is stored in the checkpoint of the query that
    reads this stream, so a restarted query resumes where it stopped.
    """
    if schema is None:
        raise ValueError("file streams need an explicit schema")
    fmt = fmt.lower()
    reader = spark.readStream.format(fmt).schema(schema)
    if fmt in TEXT_FORMATS:
        reader = reader.options(**_text_options(fmt))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)

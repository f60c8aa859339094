"""Payments from banks' statement files, in which each record takes several lines.

A record is a line ``:start`` with a checksum, one line ``name=value`` for each column, and a line ``:end``::

    :start 2868145437
    pay_id=17
    currency=%
    :end

In values, a percent sign and the two line breaks are written as ``%25``, ``%0A`` and ``%0D``; a single percent sign stands for
null. The checksum is the CRC-32 of the lines between the first and the last.

Spark reads the files as text that is cut at end lines, so a large file is shared by many tasks, and each record is read once,
wherever the file is cut. What stands before a start line without an end line of its own broke off; so did text whose checksum is
wrong. Both go to quarantine with the name of their file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from svodka.sources.tables import SCHEMAS, write_table

START, END = ":start ", "\n:end\n"
NULL = "%"
ESCAPES = {"%0A": "\n", "%0D": "\r", "%25": "%"}


def _value(fields: Column, field: T.StructField) -> Column:
    text = F.when(fields[field.name] != NULL, fields[field.name])
    for code, sign in ESCAPES.items():
        text = F.replace(text, F.lit(code), F.lit(sign))
    return text.cast(field.dataType).alias(field.name)


def read_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every record below ``folder``: its `file`, its `body`, and whether it is `whole`."""
    pieces = spark.read.option("lineSep", END).text(folder).select(F.col("_metadata.file_path").alias("file"), F.col("value"))
    records = pieces.select("file", F.explode(F.split("value", f"(?m)^(?={START})")).alias("record")).where(F.trim("record") != "")
    body = F.substring_index("record", "\n", 1)
    parts = records.select("file", "record", F.substring(body, len(START) + 1, 10).alias("sum"),
                           F.expr("substring(record, length(substring_index(record, '\n', 1)) + 2)").alias("body"))
    return parts.select("file", "record", "body", F.coalesce(F.crc32("body") == F.col("sum").try_cast("long"), F.lit(False)).alias("whole"))


def collect_statements(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Read all statement files below ``folder``; write the payments, the quarantine and the counts of each file below the new
    folder ``out``; return the payments."""
    read_statements(spark, folder).write.parquet(f"{out}/read")
    read = spark.read.parquet(f"{out}/read")
    write_table(read.where("not whole").select("file", "record"), f"{out}/quarantine")
    write_table(read.groupBy("file").agg(F.count("*").alias("read"), F.count_if(~F.col("whole")).alias("quarantined")), f"{out}/counts")
    fields = F.map_from_entries(F.transform(F.split("body", "\n"), lambda line: F.struct(
        F.substring_index(line, "=", 1), F.regexp_replace(line, "^[^=]*=", ""))))
    payments = read.where("whole").select(fields.alias("fields"))
    write_table(payments.select(*[_value(F.col("fields"), field) for field in SCHEMAS["payments"]]), f"{out}/payments")
    return spark.read.parquet(f"{out}/payments")

import os

from pyspark.sql import functions as F

from svodka.plans import layout
from svodka.plans.payments import current_payments
from svodka.session import work_path


def test_filters_read_few_files(spark, root):
    rows = {r["filter"]: r for r in layout.payments_filter_layout(spark, root).collect()}
    assert set(rows) == {"day", "payer", "amount"}
    assert sum(r.files_after for r in rows.values()) * 2 <= sum(r.files_before for r in rows.values())
    cur = current_payments(spark, root)
    large = cur.where("amount >= 50000").agg(F.count("*"), F.sum("amount")).first()
    assert (rows["amount"].n_rows, rows["amount"].amount_sum) == tuple(large)
    assert rows["payer"].n_rows == cur.where("source_id = 4 and party_key != ''").groupBy("party_key").count().agg(F.max("count")).first()[0]


def test_same_rows_in_as_many_files_of_similar_size(spark, root):
    cur, out = current_payments(spark, root).cache(), work_path(spark, "layout")
    layout.write_for_filters(cur, out)
    written = spark.read.parquet(out)
    assert written.exceptAll(cur).count() == cur.exceptAll(written).count() == 0
    sizes = [r["count"] for r in written.groupBy(F.col("_metadata.file_name").alias("f")).count().collect()]
    assert len(sizes) == layout.FILES == len([f for f in os.listdir(out.removeprefix("file:")) if f.endswith(".parquet")])
    assert max(sizes) < 3 * cur.count() / layout.FILES


def test_bits_are_interleaved(spark):
    row = spark.range(1).select(layout.interleaved([F.lit(0b10), F.lit(0b01), F.lit(0b11)], 2)).first()
    assert row[0] == 0b101011

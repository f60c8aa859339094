import datetime as dt

import pytest
from pyspark.sql import functions as F

from svodka.functions.times import utc_date, utc_hour
from svodka.operators.graph import connected_components
from svodka.operators.reports import describe_groups
from svodka.plans import parties


def test_long_chains_form_one_component(spark):
    links = spark.range(2500).select(F.explode(F.array("id", F.col("id") + 1)).alias("node"), F.col("id").alias("token"))
    labels = connected_components(links)
    assert labels.count() == 2501 and labels.where("label != 0").count() == 0


def test_statistics_of_constants_and_single_rows(spark):
    df = spark.createDataFrame([("a", 1.0, 5), ("a", 2.0, 5), ("a", 4.0, 5), ("b", 3.0, 1), (None, -1.0, 1), (None, 7.0, 2)],
                               "g string, x double, y int")
    rows = {r.g: r for r in describe_groups(df, ["g"], "x", "y").collect()}
    assert rows["a"].corr is None and (rows["a"].q1, rows["a"].median, rows["a"].q3) == (1.5, 2.0, 3.0)
    assert rows["b"].stddev is None and rows["b"].corr is None and rows["b"].median == 3.0
    assert rows[None].corr == pytest.approx(1.0) and rows[None].q1 == 1.0


def test_script_and_legal_form_make_no_conflict(spark):
    from svodka.functions.clean import clean_name, compare_name
    # Names made up for the test.
    names = ["ООО «Вестмаркет»", "OOO Vestmarket", "vestmarket, ooo", "ВЕСТМАРКЕТ"]
    df = spark.createDataFrame([(n,) for n in names], "name string").select(clean_name("name").alias("name"))
    assert df.select(compare_name("name")).distinct().count() == 1


def test_snapshot_does_not_depend_on_line_order(spark):
    time = dt.datetime(2025, 1, 1)
    row = (1, 2, "A", "org", "x", None, None, None, "омск", None, False, 5, time)
    lines = [row, (*row[:8], "тверь", *row[9:]), (*row[:4], "z", *row[5:])]
    schema = ("batch_id long, source_id int, party_key string, kind string, full_name string, tax_no string, email string, phone string, "
              "city string, balance decimal(18,2), bad_balance boolean, version long, updated_at timestamp")
    winners = {tuple(parties.snapshot_of(spark.createDataFrame(order, schema).coalesce(1)).first()) for order in (lines, lines[::-1], lines[1:] + lines[:1])}
    assert len(winners) == 1


def test_days_are_utc_in_any_session(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 1, 1, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert tuple(df.select(utc_date("t"), utc_hour("t")).first()) == (dt.date(2025, 3, 1), 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

import datetime as dt
import os
from decimal import Decimal

from svodka.plans import export
from svodka.plans.payments import current
from svodka.sources.tables import SCHEMAS, replace_partitions


def files_of(path):
    return {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_only_changed_partitions_are_written(spark, tmp_path):
    path, schema = f"{tmp_path}/table", "day date, id long, amount decimal(9,2), note string"
    days = [dt.date(2025, 1, d) for d in (1, 2, 3, 4)]
    rows = [(day, i, Decimal(i), "a") for day in [*days[:3], None] for i in range(3)]
    assert replace_partitions(spark.createDataFrame(rows, schema), path, "day") == 4
    before = files_of(path)
    assert replace_partitions(spark.createDataFrame(rows[::-1], schema), path, "day") == 0
    assert files_of(path) == before
    # day 1 stays, day 2 gets a repeated row, day 3 and the null day go, day 4 is new
    now = [*rows[:6], rows[5], (days[3], 9, None, None)]
    assert replace_partitions(spark.createDataFrame(now, schema), path, "day") == 4
    table = spark.read.parquet(path).select("day", "id", "amount", "note")
    assert sorted(table.collect(), key=str) == sorted(spark.createDataFrame(now, schema).collect(), key=str)
    assert {f for f in before if "day=2025-01-01" in f} <= files_of(path)
    # a run that speaks for days 2 and 4 only
    covers = spark.createDataFrame([(days[1],), (days[3],)], "day date")
    assert replace_partitions(spark.createDataFrame([], schema), path, "day", covers) == 2
    assert {r.day for r in spark.read.parquet(path).collect()} == {days[0]}


def line(pay, rev, day, received, amount):
    at = dt.datetime(2025, *day, 12)
    return (pay, rev, 1, 1, "P1", at, dt.datetime(2025, *received), amount, "RUB", "web", "ok", "food", None, None, False)


def test_publishing_again_writes_no_partition(spark, root, tmp_path):
    first = {r.table_name: r for r in export.export(spark, root, str(tmp_path)).collect()}
    again = {r.table_name: r for r in export.export(spark, root, str(tmp_path)).collect()}
    assert first["payments_current"].partitions_written > 100 and all(r.rows for r in first.values())
    assert {r.partitions_written for r in again.values()} == {0, None}
    assert {n: r.rows for n, r in again.items()} == {n: r.rows for n, r in first.items()}


def test_current_payments_are_shuffled_once(spark):
    lines = spark.createDataFrame([line(1, rev, (1, 1), (1, 1), Decimal(rev)) for rev in (1, 2, 2, 3)], SCHEMAS["payments"])
    found = current(lines, counts=True)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [(r.rev, r.n_lines, r.n_revs) for r in found.collect()] == [(3, 4, 3)]

from svodka.functions.clean import party_key
from svodka.plans import erasure
from svodka.plans.parties_sql import APPLIED_CTE
from svodka.session import work_path

TOTALS = "select source_id, status, cast(txn_time as date) day, count(*) n, sum(amount) amount from {payments} group by all"


def test_only_deleted_parties_are_gone(spark, root, duck):
    deleted = {tuple(r) for r in duck.execute(f"WITH {APPLIED_CTE} SELECT source_id, party_key FROM win WHERE op = 'D'").fetchall()}
    out = work_path(spark, "erased")
    counts = {r.table_name: tuple(r)[1:] for r in erasure.erase(spark, root, out).collect()}
    assert deleted and set(counts) == set(erasure.PARTY_COLUMNS)
    for name, columns in erasure.PARTY_COLUMNS.items():
        before, after = (spark.read.parquet(f"{folder}/{name}.parquet") for folder in (root, out))
        assert before.dtypes == after.dtypes
        rows = before.select("*", *[party_key(ext_id).alias(f"_{i}") for i, (_, ext_id) in enumerate(columns)]).collect()
        named = [any((r[source], r[f"_{i}"]) in deleted for i, (source, _) in enumerate(columns)) for r in rows]
        width = len(before.columns)
        if name == "payments":
            assert counts[name] == (len(rows), len(rows), sum(named))
            blank = [before.columns.index(c) for c in erasure.PERSONAL_PAYMENT_COLUMNS]
            kept = [tuple(None if gone and i in blank else value for i, value in enumerate(tuple(r)[:width])) for r, gone in zip(rows, named)]
            totals = [spark.sql(TOTALS, payments=table) for table in (before, after)]
            assert sorted(map(str, totals[0].collect())) == sorted(map(str, totals[1].collect()))
        else:
            kept = [tuple(r)[:width] for r, gone in zip(rows, named) if not gone]
            assert counts[name] == (len(rows), len(kept), 0)
        assert sorted(map(str, map(tuple, after.collect()))) == sorted(map(str, kept))


def test_lines_are_marked_where_they_are(spark):
    lines = spark.createDataFrame([(1, " a1"), (1, "A2"), (2, "A1"), (1, None)], "source_id int, ext_id string")
    deleted = spark.createDataFrame([(1, "A1")], "source_id int, party_key string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marked = erasure.with_mark(lines, "party_records", deleted)
        assert "Exchange hashpartitioning" not in marked._jdf.queryExecution().executedPlan().toString()
        assert {(r.source_id, r.ext_id) for r in marked.where("_deleted").collect()} == {(1, " a1")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

"""Operators checked against brute-force Python on small hand-built rows,
including ties, nulls, a hot key and gaps exactly at the limit."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from svodka.functions.clean import clean_city, clean_name, clean_phone, clean_tax_no, parse_balance, party_key
from svodka.functions.urls import normalize_url
from svodka.operators.changes import build_history, reconcile
from svodka.operators.dedup import latest_per_key
from svodka.operators.reports import profile
from svodka.operators.sequence import band_self_join, running_totals, sessions, time_chunk

T0 = dt.datetime(2025, 3, 1, 10, 0, 0)


def _events(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        party = "HOT" if rnd.random() < 0.4 else f"P{rnd.randint(1, 8)}"
        t = T0 + dt.timedelta(seconds=rnd.choice([0, 30, 60, 1800, 1801, 3600, 7200]) * rnd.randint(0, 40))
        rows.append((i, 1, party, t, Decimal(rnd.choice(["10.00", "10.00", "-3.50", "99.99"]))))
    return rows


def test_running_totals_match_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "pay_id long, source_id int, party_key string, txn_time timestamp, amt decimal(12,2)")
    out = running_totals(df, ["source_id", "party_key"], ["txn_time", "pay_id"], time_chunk("txn_time", 600),
                         {"run": F.col("amt")})
    got = {r.pay_id: (r.seq, r.run) for r in out.collect()}
    by_party = {}
    for r in rows:
        by_party.setdefault(r[2], []).append(r)
    for party, rs in by_party.items():
        total = Decimal("0")
        for i, r in enumerate(sorted(rs, key=lambda x: (x[3], x[0])), start=1):
            total += r[4]
            assert got[r[0]] == (i, total)


def test_sessions_match_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "pay_id long, source_id int, party_key string, txn_time timestamp, amt decimal(12,2)")
    got = sorted((r.party_key, r.session_start, r.session_end, r.n_payments)
                 for r in sessions(df, ["source_id", "party_key"], "txn_time", 1800, chunk_seconds=900).collect())
    expected = []
    by_party = {}
    for r in rows:
        by_party.setdefault(r[2], []).append(r[3])
    for party, ts in by_party.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if (t - last).total_seconds() > 1800:
                expected.append((party, start, last, n))
                start, n = t, 0
            last, n = t, n + 1
        expected.append((party, start, last, n))
    assert got == sorted(expected)


def test_band_self_join_match_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "pay_id long, source_id int, party_key string, txn_time timestamp, amt decimal(12,2)")
    got = sorted((r.first_id, r.second_id) for r in
                 band_self_join(df, ["source_id", "party_key", "amt"], "txn_time", 120, "pay_id").collect())
    expected = []
    for a in rows:
        for b in rows:
            if a[0] == b[0] or a[2] != b[2] or a[4] != b[4]:
                continue
            g = (b[3] - a[3]).total_seconds()
            if 0 <= g <= 120 and (g > 0 or a[0] < b[0]):
                expected.append((a[0], b[0]))
    assert got == sorted(expected)


def test_latest_per_key_prefers_greatest_order(spark):
    df = spark.createDataFrame([("a", 1, 5, "x"), ("a", 2, 1, "y"), ("a", 2, 3, "z"), ("b", None, 1, "n")],
                               "k string, v int, t int, val string")
    got = {r.k: r.val for r in latest_per_key(df, ["k"], [F.col("v"), F.col("t")], keep=["val"]).collect()}
    assert got == {"a": "z", "b": "n"}


def test_history_merges_runs_and_ends_at_delete(spark):
    t = [T0 + dt.timedelta(days=i) for i in range(6)]
    rows = [("k", 1, t[0], "msk", False), ("k", 2, t[1], "msk", False), ("k", 3, t[2], "spb", False),
            ("k", 4, t[3], None, True), ("k", 5, t[4], "spb", False), ("k", 6, t[5], "spb", False)]
    df = spark.createDataFrame(rows, "key string, version long, ts timestamp, city string, d boolean")
    got = sorted((tuple(r) for r in build_history(df, ["key"], "version", "ts", ["city"], F.col("d")).collect()),
                 key=lambda r: r[4])
    assert got == [("k", "msk", t[0], t[2], 1), ("k", "spb", t[2], t[3], 3), ("k", "spb", t[4], None, 5)]


def test_reconcile_labels(spark):
    left = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "c", "y")], "id int, n string, c string")
    right = spark.createDataFrame([(1, "a", None), (2, "B", "x"), (4, "d", "z")], "id int, n string, c string")
    got = {r.id: (r.state, list(r.changed_cols)) for r in reconcile(left, right, ["id"], ["n", "c"]).collect()}
    assert got == {1: ("same", []), 2: ("changed", ["n"]), 3: ("removed", []), 4: ("added", [])}


def test_cleaning_rules(spark):
    # Made-up values in the formats the sources use.
    rows = [(" ООО «Ёлка»  Плюс ", "'7701 234567", "+7 (912) 555-01-02", "  г. Москва ", "1 234,50", " 00123 "),
            ("ИП Петров", "000000000000", "8 912 555 0102", "", "6.9688E+03", "ab-1"),
            (None, None, "12345", None, "n/a", None)]
    df = spark.createDataFrame(rows, "name string, tax string, phone string, city string, bal string, ext string")
    out = df.select(clean_name("name").alias("n"), clean_tax_no("tax").alias("t"), clean_phone("phone").alias("p"),
                    clean_city("city").alias("c"), parse_balance("bal").alias("b"), party_key("ext").alias("k"))
    got = [tuple(r) for r in out.collect()]
    assert got[0] == ("ооо елка плюс", "7701234567", "9125550102", "москва", Decimal("1234.50"), "123")
    assert got[1] == ("ип петров", None, "9125550102", None, Decimal("6968.80"), "AB-1")
    assert got[2] == (None, None, None, None, None, None)


def test_url_normalisation(spark):
    rows = [("https://OrgCards.Example/card/1/?utm_source=x&id=5#top",), ("  http://a.example/",),
            ("htps//broken example",), ("ftp://a.example/x",), ("https://a.example/p?utm_a=1",)]
    got = [r[0] for r in spark.createDataFrame(rows, "u string").select(normalize_url("u")).collect()]
    assert got == ["https://orgcards.example/card/1?id=5", "http://a.example/", None, None, "https://a.example/p"]


def test_profile_shuffles_only_values(spark):
    rows = [(1, "a", True), (2, " ", None), (2, None, True), (2, "Б", True)]
    found = profile(spark.createDataFrame(rows, "id long, name string, flag boolean"), "t")
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [("t", "flag", 4, 1, 1, None, None, None), ("t", "id", 4, 0, 2, "1", "2", None),
                                                   ("t", "name", 4, 1, 3, " ", "Б", 1)]
    assert [tuple(r)[2:] for r in profile(spark.createDataFrame([], "name string"), "t").collect()] == [(0, 0, 0, None, None, None)]

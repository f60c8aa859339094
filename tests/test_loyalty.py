import datetime as dt

import pytest

from svodka.plans import events, loyalty, loyalty_sql

from .compare import assert_same


def test_event_funnel(spark, root, duck):
    duck.execute(f"CREATE OR REPLACE VIEW events AS SELECT * FROM read_parquet('{root}/events.parquet')")
    assert assert_same(events.event_funnel(spark, root), duck, loyalty_sql.EVENT_FUNNEL_SQL) == 30


def test_funnel_limits(spark):
    def at(hours, micros=0):
        return dt.datetime(2025, 1, 1, 12) + dt.timedelta(hours=hours, microseconds=micros)

    # Events made up for the test: one user a case.
    cases = {1: [("view", at(0)), ("click", at(0)), ("purchase", at(1))],  # a click at the same time is not later
             2: [("view", at(0)), ("click", at(1)), ("purchase", at(24))], 3: [("view", at(0)), ("click", at(1)), ("purchase", at(24, 1))],
             4: [("view", at(0)), ("purchase", at(1)), ("click", at(2)), ("purchase", at(2))], 5: [("view", at(0)), ("view", at(1)), ("click", at(23)), ("purchase", at(25))],
             6: [("view", None), ("view ", at(0))], None: [("view", at(0))]}
    rows = [(time, user, kind, 1.0) for user, lines in cases.items() for kind, time in lines]
    table = spark.createDataFrame(rows + rows[:3], "ts timestamp_ntz, user_id long, event_type string, value double")
    assert [tuple(r) for r in events.funnel(table).collect()] == [(dt.date(2025, 1, 1), 6, 5, 2, 2, 24.0)]


def test_payer_survival_curves(spark, root, duck):
    assert assert_same(loyalty.payer_survival_curves(spark, root), duck, loyalty_sql.PAYER_SURVIVAL_CURVES_SQL) > 50


def test_survival_with_ties_and_a_last_lapse(spark):
    lives = spark.createDataFrame([(1, 5, True), (1, 5, False), (1, 2, True), (1, 2, False), (1, 9, True), (2, 3, False)], "source_id int, days int, lapsed boolean")
    rows = [(r.days, r.at_risk, r.lapsed, r.survival) for r in loyalty.survival(lives).orderBy("days").collect()]
    assert rows == [(2, 5, 1, 0.8), (5, 3, 1, pytest.approx(0.8 * 2 / 3)), (9, 1, 1, 0.0)]


def test_returning_payers_are_near_the_exact_counts(spark, root):
    exact = {}
    paid = loyalty.payers(spark.read.parquet(f"{root}/payments.parquet"))
    for source, key, time in paid.collect():
        exact.setdefault((source, time.astimezone(dt.timezone.utc).date().replace(day=1)), set()).add(key)
    rows = loyalty.returning_payers(spark, root).collect()
    assert {(r.source_id, r.month_a, r.month_b) for r in rows} == {(s, a, b) for s, a in exact for t, b in exact if s == t and a < b}
    for r in rows:
        a, b = exact[r.source_id, r.month_a], exact[r.source_id, r.month_b]
        for found, true in ((r.payers_a, a), (r.payers_b, b), (r.either, a | b), (r.returning, a & b)):
            assert abs(found - len(true)) <= 0.05 * len(a | b)

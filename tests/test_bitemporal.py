import datetime as dt
import random

from pyspark.sql import functions as F

from svodka.operators.bitemporal import as_known, known_history
from svodka.plans import knowledge, loyalty_sql

from .compare import assert_same

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def day(n):
    return START + dt.timedelta(days=n)


def history_of(spark, lines):
    """`lines` are (key, value, rank, valid day, known day, deleted)."""
    table = spark.createDataFrame([(k, v, r, day(t), day(at), gone) for k, v, r, t, at, gone in lines],
                                  "key string, value string, rank int, t timestamp, at timestamp, gone boolean").repartition(3)
    return known_history(table, ["key"], ["value"], [F.col("rank")], "t", "at", "gone").cache()


def test_any_pair_of_dates_by_trial(spark):
    rng = random.Random(8)
    lines = [(rng.choice("ab"), rng.choice(["x", "y", None]), i, rng.randrange(8), rng.randrange(8), rng.random() < 0.2) for i in range(40)]
    history = history_of(spark, lines + lines[:5])
    for t in range(9):
        for known in range(9):
            expected = {}
            for line in sorted(lines, key=lambda line: line[2]):
                if line[3] <= t and line[4] <= known:
                    expected[line[0]] = line
            expected = {key: line[1] for key, line in expected.items() if not line[5]}
            rows = as_known(history, F.lit(day(t)), F.lit(day(known))).collect()
            assert {r.key: r.value for r in rows} == expected and len(rows) == len(expected)


def test_late_correction_keeps_earlier_answers(spark):
    lines = [("a", "x", 1, 0, 0, False), ("a", "y", 3, 10, 10, False), ("a", "z", 2, 5, 20, False)]
    rows = {(r.value, r.valid_from, r.valid_to, r.known_from, r.known_to) for r in history_of(spark, lines).select(
        "value", *[F.date_diff(F.to_date(c), F.lit(START)).alias(c) for c in ("valid_from", "valid_to", "known_from", "known_to")]).collect()}
    assert rows == {("x", 0, None, 0, 10), ("x", 0, 10, 10, 20), ("x", 0, 5, 20, None), ("z", 5, 10, 20, None), ("y", 10, None, 10, None)}
    assert history_of(spark, []).count() == 0


def test_party_state_as_known(spark, root, duck):
    assert assert_same(knowledge.party_state_as_known(spark, root), duck, loyalty_sql.PARTY_STATE_AS_KNOWN_SQL) > 100

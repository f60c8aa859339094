import datetime as dt
import random

from svodka.functions.clean import compare_name
from svodka.plans import parties, suggestions
from svodka.sources.tables import SCHEMAS


def test_similar_names_without_a_shared_identifier(spark, tmp_path):
    # Parties made up for the test.
    names = [("Иванов Петр", "1234567890"), ("Иваноф Петр", None), ("Ivanow Petr", "1234567890"), ("Сидоров Олег", None), ("ООО Вестмаркет", None), ("Вестмаркетт", None)]
    rows = [(1, 1, str(i), "org", name, tax, None, None, None, None, 1, dt.datetime(2025, 1, 1)) for i, (name, tax) in enumerate(names)]
    spark.createDataFrame(rows, SCHEMAS["party_records"]).write.parquet(f"{tmp_path}/party_records.parquet")
    found = {(r.name_a, r.name_b) for r in suggestions.near_duplicate_party_names(spark, str(tmp_path)).collect()}
    assert found == {("ivanof petr", "ivanov petr"), ("ivanof petr", "ivanow petr"), ("vestmarket", "vestmarkett")}


def test_equal_names_of_unlinked_records(spark, tmp_path):
    # Parties made up for the test: 0 and 1 are linked by a tax number, 3 and 4 by an e-mail.
    lines = [("Иванов Петр", "1234567890", None), ("ИВАНОВ ПЕТР", "1234567890", None), ("Ivanov Petr", None, None), ("Иванов Петр", None, "a@b.example"),
             ("Ivanow Petr", None, "a@b.example"), ("Сидоров Олег", None, None)]
    rows = [(1, 1, f"K{i}", "person", name, tax, email, None, None, None, 1, dt.datetime(2025, 1, 1)) for i, (name, tax, email) in enumerate(lines)]
    spark.createDataFrame(rows, SCHEMAS["party_records"]).write.parquet(f"{tmp_path}/party_records.parquet")
    found = {(r.key_a, r.key_b, round(r.similarity, 2)) for r in suggestions.near_duplicate_party_names(spark, str(tmp_path)).collect()}
    assert found == {("K0", "K2", 1.0), ("K0", "K3", 1.0), ("K0", "K4", 0.91)}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_similar_names_equal_brute_force(spark, tmp_path):
    # Names made up for the test, with letters changed, dropped or added anywhere.
    rng = random.Random(6)
    names = {"ivanov petr", "ovanov petr"}
    for _ in range(40):
        name = " ".join("".join(rng.choices("abdegiklmnoprstuv", k=rng.randint(3, 12))) for _ in range(rng.randint(1, 4)))
        for _ in range(5):
            names.add(name)
            i = rng.randrange(len(name))
            name = name[:i] + rng.choice(["", "a", "o", name[i] + "n"]) + name[i + 1:]
    rows = [(1, 1, str(i), "org", name, None, None, None, None, None, 1, dt.datetime(2025, 1, 1)) for i, name in enumerate(sorted(names))]
    spark.createDataFrame(rows, SCHEMAS["party_records"]).write.parquet(f"{tmp_path}/party_records.parquet")
    compared = {r.name for r in parties.party_snapshot(spark, str(tmp_path)).select(compare_name("full_name").alias("name")).collect()}
    expected = {(a, b) for a in compared for b in compared if a < b and 1 - edits(a, b) / max(len(a), len(b)) >= 0.85}
    found = [(r.name_a, r.name_b) for r in suggestions.near_duplicate_party_names(spark, str(tmp_path)).collect() if r.name_a != r.name_b]
    assert len(expected) > 50 and ("ivanov petr", "ovanov petr") in expected
    assert sorted(found) == sorted(expected)


def test_unusual_payments_score_higher(spark, root):
    rows = suggestions.payment_anomaly_detector(spark, root).collect()
    assert len({r.pay_id for r in rows}) == len(rows) > 1000
    scores = sorted(r.score for r in rows)
    assert scores[0] > 0 and scores[-1] > scores[len(scores) // 2] + 5

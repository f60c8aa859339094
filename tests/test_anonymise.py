import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from svodka.functions.times import utc_date
from svodka.plans import anonymise
from svodka.plans.parties import party_snapshot


def order(value):
    return value is not None, value if value is not None else 0


def check(parties, found, least=10):
    """Every party lies within exactly one group, groups are large enough, and none can be cut further."""
    assert Counter(p[3] for p in parties) == Counter(r.balance for r in found)
    groups = Counter(tuple(r)[:6] for r in found)
    members = {group: [] for group in groups}
    for party in parties:
        own = [g for g in groups if all(order(g[2 * i]) <= order(party[i]) <= order(g[2 * i + 1]) for i in range(3))]
        assert len(own) == 1
        members[own[0]].append(party)
    for group, size in groups.items():
        assert size == len(members[group]) >= least
        for i in range(3):
            values = [order(p[i]) for p in members[group]]
            assert all(min(n := sum(v < cut for v in values), size - n) < least for cut in set(values))


def test_random_parties_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(anonymise, "TASK_ROWS", 90)
    rng = random.Random(3)
    parties = [(rng.choice([1, 2, 3]), rng.choice([None, "омск", "омск", "омск", "уфа", "Уфа"]), dt.date(2025, 1, 1) + dt.timedelta(int(rng.expovariate(0.1))),
                rng.choice([None, Decimal(i)])) for i in range(700)]
    table = spark.createDataFrame(parties, "source_id int, city string, updated_on date, balance decimal(18,2)").repartition(5)
    check(parties, anonymise.extract(table).collect())
    assert anonymise.extract(table.limit(9)).count() == 0 == anonymise.extract(table.limit(0)).count()
    assert anonymise.extract(table.limit(11)).count() == 11


def test_all_parties(spark, root):
    parties = party_snapshot(spark, root).select("source_id", "city", utc_date("updated_at"), "balance").collect()
    check([tuple(p) for p in parties], anonymise.anonymised_party_extract(spark, root).collect())

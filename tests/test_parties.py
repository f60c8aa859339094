import pytest
from pyspark.sql import functions as F

from svodka.plans import parties, parties_sql

from .compare import assert_same

CASES = [
    (parties.clean_party_records, parties_sql.CLEAN_PARTY_RECORDS_SQL),
    (parties.party_snapshot, parties_sql.PARTY_SNAPSHOT_SQL),
    (parties.apply_party_changes, parties_sql.APPLY_PARTY_CHANGES_SQL),
    (parties.reconcile_party_state, parties_sql.RECONCILE_PARTY_STATE_SQL),
    (parties.change_feed_health, parties_sql.CHANGE_FEED_HEALTH_SQL),
    (parties.silent_parties, parties_sql.SILENT_PARTIES_SQL),
    (parties.source_overlap, parties_sql.SOURCE_OVERLAP_SQL),
    (parties.cross_source_conflicts, parties_sql.CROSS_SOURCE_CONFLICTS_SQL),
    (parties.party_match_candidates, parties_sql.PARTY_MATCH_CANDIDATES_SQL),
    (parties.orphan_payments, parties_sql.ORPHAN_PAYMENTS_SQL),
    (parties.enrich_payments, parties_sql.ENRICH_PAYMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_resolve_parties_equals_union_find(spark, root):
    snap = parties.party_snapshot(spark, root).select("source_id", "party_key", "tax_no", "email").collect()
    nodes = [(r.source_id, r.party_key) for r in snap]
    by_token = {}
    for r in snap:
        for tok in (("t", r.tax_no), ("e", r.email)):
            if tok[1] is not None:
                by_token.setdefault(tok, []).append((r.source_id, r.party_key))
    pairs = [(members[0], m) for members in by_token.values() for m in members[1:]]
    expected = _union_find(pairs, nodes)
    got = {(r.source_id, r.party_key): r.party_id for r in parties.resolve_parties(spark, root).collect()}
    assert len(got) == len(nodes)
    for n, root_node in expected.items():
        assert got[n] == f"{root_node[0]}:{root_node[1]}"


def test_golden_one_row_per_party(spark, root):
    gold = parties.golden_party_records(spark, root)
    res = parties.resolve_parties(spark, root)
    assert gold.count() == res.select("party_id").distinct().count()
    sizes = res.groupBy("party_id").agg(F.count(F.lit(1)).alias("n"))
    j = gold.join(sizes, "party_id").where(F.size("member_keys") != F.col("n"))
    assert j.count() == 0


def test_apply_changes_is_idempotent(spark, root):
    from svodka.sources.tables import load
    snap = parties.party_snapshot(spark, root)
    ch = parties.clean_changes(load(spark, root, "party_changes"))
    once = parties.apply_changes(snap, ch)
    again_input = once.withColumn("updated_at", F.lit(None).cast("timestamp")).withColumn(
        "n_versions", F.lit(1).cast("bigint"))
    twice = parties.apply_changes(again_input, ch)
    cols = ["source_id", "party_key", "full_name", "email", "phone", "city", "balance", "version"]
    assert once.select(cols).exceptAll(twice.select(cols)).count() == 0
    assert twice.select(cols).exceptAll(once.select(cols)).count() == 0


def test_history_has_one_open_interval_per_key(spark, root):
    h = parties.party_history(spark, root)
    bad = h.where(F.col("valid_to").isNull()).groupBy("source_id", "party_key").count().where("count > 1")
    assert bad.count() == 0

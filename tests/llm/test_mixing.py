import os
from collections import defaultdict

import pytest

from svodka.llm import mixing


def shared_out(sizes, weights=mixing.WEIGHTS, total_share=mixing.TOTAL_SHARE, most=mixing.MOST_REPEATS):
    """Share out by weight, cap, and share out the excess again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), total_share * sum(sizes.values()), set(names)
    while left > 1e-9 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = 0.0
        for s in list(free):
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                free.remove(s)
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 40, None: 7}, {"a": 5, "b": 5, "c": 5}, {"x": 9}, {"a": 0, "b": 4, "é": 900, "z": 1},
    {"a": 0, None: 0},
])
def test_targets_equal_repeated_sharing(spark, sizes):
    sized = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(sizes.items())], "id long, source string, size long")
    rows = mixing.source_targets(sized).collect()
    assert {r.source: r.target for r in rows} == pytest.approx(shared_out(sizes))


def test_mix_report(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = {r.doc_id: r for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = mixing.mix_report(spark, root).collect()
    assert {r.doc_id for r in rows} == set(docs) and len(rows) == len(docs)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.size == len((docs[r.doc_id].text or "").split())
        assert 0 <= r.taken <= 2 * r.size
        sizes[docs[r.doc_id].source] += r.size
        taken[docs[r.doc_id].source] += r.taken
    target = shared_out(sizes)
    for r in rows:
        source = docs[r.doc_id].source
        assert r.source_size == sizes[source] and r.target == pytest.approx(target[source])
        assert taken[source] == pytest.approx(target[source], rel=0.05)
    assert sorted(rows) == sorted(mixing.mix_report(spark, root).collect())


def test_mix_keeps_columns_and_odd_rows(spark):
    rows = [(1, "a b", "s", 4, 1.0), (2, None, "s", 4, 1.0), (3, "", None, 4, 1.0), (4, "x y z", None, 4, 1.0),
            (4, "x y z", None, 4, 1.0), (None, "q", "t", 4, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, target double")
    mixed = mixing.mix(docs)
    assert mixed.schema == docs.schema
    assert set(mixed.collect()) <= set(docs.collect())
    assert mixing.mix(docs.limit(0)).count() == 0

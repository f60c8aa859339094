import os
import random

import numpy as np
import pyarrow as pa
import pytest

from svodka.llm import jaccard_join as join


def shingles(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def by_brute_force(texts):
    """Components by comparing all pairs; `texts` maps ids to texts."""
    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])]
    moved = True
    while moved:
        moved = False
        for i, j in links:
            low = min(label[i], label[j])
            moved |= label[i] != label[j]
            label[i] = label[j] = low
    return {i: (len(sets[i]), label[i]) for i in texts}


def made_up_texts(n_groups=25, seed=5):
    """Random texts, each with copies in which some words were changed, dropped or added, around a common passage."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 6)))
    passage = " ".join(word() for _ in range(30))
    texts = [None, "", " \n", "one", "one", "One two", "one two three four five", "one two three four five six"]
    for g in range(n_groups):
        base = [word() for _ in range(rng.choice([4, 6, 9, 14, 30, 60, 64, 130, 300, 900]))]
        for _ in range(60 if g == 3 else rng.randint(1, 7)):
            edits = rng.choice([0, 0.005, 0.01, 0.02, 0.04])
            copy = [rng.choice([word(), w + " " + word(), ""]) if rng.random() < edits else w for w in base]
            texts.append(" ".join(copy) + rng.choice(["", "", " " + passage]))
    rng.shuffle(texts)
    return dict(enumerate(texts, 100))


@pytest.mark.parametrize(("crowd", "block"), [(16, 1000), (3, 7)])
def test_components_equal_brute_force(spark, monkeypatch, crowd, block):
    monkeypatch.setattr(join, "BLOCK", block)
    monkeypatch.setattr(join, "BUCKET_DOCUMENTS", 20)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, key string, id int").repartition(3)
    found = {r.id: (r.n_shingles, r.component) for r in join.components(docs).collect()}
    assert found == by_brute_force(texts)


def test_linked_sets_share_more_than_the_slack():
    sets = [s for s in join.shingle_sets(pa.array(made_up_texts(60, 9).values())) if len(s)]
    sent = [join.signatures(s) for s in sets]
    linked = 0
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(np.intersect1d(a, sets[j]))
            if 100 * common >= 80 * (len(a) + len(sets[j]) - common):
                linked += 1
                same = np.intersect1d(sent[i], sent[j])
                bands = (same >> np.uint64(52) & np.uint64(63)).tolist()
                assert any(bands.count(b) > join.slack(b) for b in set(bands))
    assert linked > 200


def test_crowds_are_found_in_small_buffers(monkeypatch):
    rng = np.random.default_rng(1)
    found = rng.integers(0, 60, 3000).astype(np.uint64)
    owners = rng.integers(0, 200, 3000)
    rows = [(0, found[i:i + 100].tobytes(), owners[i:i + 100].tobytes()) for i in range(0, 3000, 100)]
    batch = pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], ["bucket", "signatures", "owners"])
    monkeypatch.setattr(join, "BUFFERED", 250)
    rows = [r for b in join._meet(iter([batch])) for r in b.to_pylist()]
    assert {(r["signature"], r["a"]) for r in rows} == set(zip(found.tolist(), owners.tolist(), strict=True))


def test_repeated_and_missing_ids(spark):
    # Texts made up for the test.
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(7, text), (7, "something else"), (9, text), (None, text), (None, None)], "doc_id long, text string")
    assert sorted(join.components(docs).collect(), key=str) == sorted([(7, 46, 7), (7, 1, 7), (9, 46, 7), (None, 46, None), (None, 0, None)], key=str)
    assert join.one_of_each(docs).count() == 4
    assert join.components(docs.limit(0)).count() == 0


def test_short_texts_are_no_candidates(spark):
    # Texts made up for the test.
    docs = spark.createDataFrame([(f"short text {i}",) for i in range(60)] + [(f"one two three four five {i}",) for i in range(60)], "text string")
    assert join.candidate_groups(docs).count() == 0


def test_all_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = dict(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect())
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in join.component_report(spark, root).collect()} == by_brute_force(texts)

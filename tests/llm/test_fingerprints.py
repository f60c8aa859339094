import random

import numpy as np
import pyarrow as pa
import pytest

from svodka.llm import fingerprints, words
from svodka.llm.fingerprints import fingerprint, likeness, near_duplicate_links, signatures


def shingles(text, size=5):
    parts = (text or "").translate({c: c + 32 for c in range(65, 91)}).split(" ") if text else []
    parts = [p for p in parts if p]
    return {tuple(parts[i:i + size]) for i in range(max(len(parts) - size + 1, min(len(parts), 1)))}


def jaccard(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def made_up_texts(seed=3):
    """Texts of random words, with copies in which some words were changed."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 9) + str(rng.randint(0, 99)) for _ in range(n))
             for n in (3, 5, 60, 200, 400, 9000)]
    for text in texts[2:]:
        for share in (0.002, 0.01, 0.05, 0.3):
            texts.append(" ".join(w if rng.random() > share else "new" + str(rng.random()) for w in text.split(" ")))
    return [*texts, "", None, " ", texts[3], texts[3].upper()]


def test_shingles_equal_a_plain_count():
    texts = made_up_texts()
    hashes, bounds = words.hash_shingles(*words.hash_words(pa.array(texts)))
    seen = {}
    for i, text in enumerate(texts):
        own = hashes[bounds[i]:bounds[i + 1]]
        assert len(np.unique(own)) == len(shingles(text))
        seen.setdefault(frozenset(shingles(text)), set()).add(tuple(np.unique(own)))
    assert all(len(v) == 1 for v in seen.values()) and len(set.union(*seen.values())) == len(seen)


def test_words_across_blocks(monkeypatch):
    texts = pa.array(made_up_texts() + ["x" * 700 + " y", "é\n\tя\x0b"])
    whole = words.hash_words(texts)
    for size in (16, 100):
        monkeypatch.setattr(words, "BLOCK_BYTES", size)
        small = words.hash_words(texts)
        assert np.array_equal(whole[0], small[0]) and np.array_equal(whole[1], small[1])


def test_likeness_follows_jaccard(spark):
    texts = made_up_texts()
    rows = signatures(pa.array(texts))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            assert abs((rows[i] == rows[j]).mean() - jaccard(a, b)) < 0.2
    pairs = spark.createDataFrame([(a, b, "x") for a in texts for b in texts], "a string, b string, fingerprint string")
    near = pairs.select("a", "b", likeness(fingerprint("a"), fingerprint("b")).alias("near")).collect()
    assert all(abs(r.near - jaccard(r.a, r.b)) < 0.2 for r in near)
    assert np.mean([abs(r.near - jaccard(r.a, r.b)) for r in near]) < 0.02


def test_near_duplicate_links(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, texts[3], 1)], "doc_id long, text string, id int")
    links = near_duplicate_links(docs).collect()
    assert links and all(abs(r.jaccard - jaccard(texts[r.id], texts[r.near_id])) < 1e-9 and r.jaccard >= 0.8 for r in links)
    linked = {r.id for r in links} | {r.near_id for r in links}
    for i, a in enumerate(texts):
        near = [j for j, b in enumerate(texts) if i != j and shingles(a) and jaccard(a, b) >= 0.85]
        assert not near or i in linked
    assert near_duplicate_links(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1000, 7])
def test_groups_on_one_template_equal_brute_force(spark, monkeypatch, block):
    # Texts made up for the test: just below 0.8 alike through a common template, and some just above by two more words.
    monkeypatch.setattr(fingerprints, "GROUP_BLOCK", block)
    rng = random.Random(4)
    own = lambda n: " ".join(str(rng.random()) for _ in range(n))
    template, texts = own(100), []
    for _ in range(40):
        start = f"{template} {own(2)}"
        texts += [f"{start} {own(11)}" for _ in range(rng.randint(1, 3))]
    texts += texts[:3]
    rng.shuffle(texts)
    pairs = [(i, j) for i, a in enumerate(texts) for j, b in enumerate(texts[:i]) if jaccard(a, b) >= 0.8]

    def components(links):
        label = list(range(len(texts)))
        for i, j in links:
            label = [label[j] if x == label[i] else x for x in label]
        return {frozenset(i for i, x in enumerate(label) if x == y) for y in label}

    links = near_duplicate_links(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(r.near_id < r.id and abs(r.jaccard - jaccard(texts[r.id], texts[r.near_id])) < 1e-9 for r in links)
    assert 20 < len(components(pairs)) < len(texts) and components((r.id, r.near_id) for r in links) == components(pairs)

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from svodka.llm import collocations

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def expected(rows, least, top):
    """The same phrases by counting every run of words."""
    found = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(str.maketrans(UPPER, LOWER))):
            words = re.findall(r"[^\x20\x09]+", piece)
            found[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        candidates = {phrase for phrase, count in f.items() if len(phrase) > 1 and count >= least}
        inside = {p[i:j] for p in candidates for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p] >= f[p[i:j]]}
        scored = []
        for phrase in candidates - inside:
            cuts = [(1000 * f[phrase] * n // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -f[phrase], " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        out += [(lang, rank, text.decode(), -a, left, right, n, -score)
                for rank, (score, a, text, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


# Texts made up for the test.
TEXTS = [("en", "New York, new york! The New York times\tthe new york times"), ("en", None), (None, "a b a b a b"), ("und", "a b"),
         ("en", ""), ("fr", " .;\n"), ("fr", "été été été été. Été"), ("en", "times the\x0bnew york"), *[("en", "one two three four five six")] * 3,
         ("en", "word " * 20_000), ("de", "ÄB äb \x00 x"), ("de", "ÄB äb \x00 x")]


@pytest.mark.parametrize("least", [1, 2, 3])
def test_odd_texts(spark, monkeypatch, least):
    monkeypatch.setattr(collocations, "TASK_WORDS", 3000)
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in TEXTS], "lang string, text string, n int, word string").repartition(3)
    assert sorted(map(tuple, collocations.mine(docs, least=least, top=9).collect())) == expected(TEXTS, least, 9)


def test_all_documents_and_ranges_of_few_suffixes(spark, monkeypatch):
    monkeypatch.setattr(collocations, "TASK_WORDS", 5000)
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    rows = docs.select("lang", "text").collect()
    assert sorted(map(tuple, collocations.mine(docs, least=8, top=500).collect())) == expected(rows, 8, 500)


def test_scores_beyond_64_bits(spark):
    phrases = spark.createDataFrame([([1, 2], 3 * 10**12), ([1], 4 * 10**12), ([2], 5 * 10**12)], "words array<long>, n long")
    totals = spark.createDataFrame([(1, 7 * 10**13)], "first long, n long")
    assert collocations.score_phrases(phrases, totals).first().score == 1000 * 3 * 7 * 10**25 // (4 * 5 * 10**24)


def test_ranges_add_up():
    random = np.random.default_rng(3)
    rows = random.integers(1, 4, (400, 3))
    rows = rows[np.lexsort(rows.T[::-1])]
    whole = {tuple(words): n for words, n in collocations.count_prefixes(rows.T, np.ones(400, np.int64), 30)}
    parts = Counter()
    for part in np.array_split(rows, 7):
        for words, n in collocations.count_prefixes(part.T[:, random.permutation(len(part))], np.ones(len(part), np.int64), 30):
            parts[tuple(words)] += n
    assert {words: n for words, n in parts.items() if n >= 30} == {words: n for words, n in whole.items() if n >= 30}


def test_empty_table(spark):
    assert collocations.mine(spark.createDataFrame([], "lang string, text string")).count() == 0

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from svodka.llm import spelling_variants


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(occurrences, least, ratio):
    n = {word: count for word, count in Counter(occurrences).items() if word and len(word) >= 6 and count >= least}
    out, forms = {}, {}
    for word in n:
        others = [other for other in n if near(word, other)]
        best = min(others, key=lambda other: (-n[other], other), default=None)
        forms[word] = best if best and n[best] >= ratio * n[word] else None
        out[word] = len(others)

    def root(word):
        return root(forms[word]) if forms[word] else word

    return sorted((w, forms[w] or "", root(w), n[w], out[w], n.get(forms[w])) for w in n)


def rows_of(found):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n) for r in found.collect())


@pytest.mark.parametrize("block", [16_384, 9])
def test_random_words(spark, monkeypatch, block):
    monkeypatch.setattr(spelling_variants, "BLOCK", block)
    monkeypatch.setattr(spelling_variants, "GROUP_WORDS", 60)
    monkeypatch.setattr(spelling_variants, "CHUNK_WORDS", 16)
    random = np.random.default_rng(4)
    words = ["".join(random.choice(list("aбé"), random.integers(5, 9))) for _ in range(400)]
    words += ["weather"] * 60 + ["wether"] * 10 + ["wethr"] * 9 + ["wethar"] * 2 + ["x" * 3000] * 12 + ["x" * 2999] * 2 + [None, "", "short"]
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(3)
    assert rows_of(spelling_variants.variants(table, 2, 2)) == expected(words, 2, 2)


def test_words_of_texts(spark):
    texts = spark.createDataFrame([("It's ÉTÉ—Äpfel2x",), (None,), ("",), ("1 2",)], "text string")
    assert [r[0] for r in texts.select(spelling_variants.words_of("text")).collect()] == [["it", "s", "ÉtÉ", "Äpfel", "x"], None, [], []]


def test_long_chains_end(spark):
    forms = spark.createDataFrame([(str(i), str(i + 1)) for i in range(20)], "word string, form string")
    assert {r.root for r in spelling_variants.follow(forms).collect()} == {"20"}


def test_empty_table(spark):
    assert spelling_variants.variants(spark.createDataFrame([], "word string").select("word", F.lit(1).alias("n"))).count() == 0

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st

from svodka.llm import word_bpe
from svodka.llm.word_automaton import Transducer, build, merged_states

# Texts made up for the test.
TEXTS = ["", None, " \n\t ", "Hello, World! it's 12345 o'clock.", "don't 'sun ,'s ''s can'T'VE we'll 'll", "ÉCOLE Été «мир». naïve—word. 5×4÷2",
         "a\x01b\x1cc \x85 d\xa0e \x00", "H̱ éa ≠ İ ÀÞß ſ K İx", "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|>.", "< | a<b |>",
         "word " * 3000, "x" * 3000, " " * 100_000 + "x", "same text", "same text", "\U0001f600,ok", "é,", "Éa.b-c_d2"]
WORDS = ["word", "text", "same", "it's", "hello", ",", ".", "école", "12345", "x", "xx", "don't"]


@pytest.fixture(scope="module")
def tokenizer():
    return word_bpe.load_tokenizer(word_bpe.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoder():
    return word_bpe.Encoder(word_bpe.TOKENIZER_FILE, word_bpe.compile_lexicon(WORDS))


def test_transducer_shares_ends_and_finds_exactly_its_words():
    words = {b"tap": [1], b"taps": [2, 3], b"top": [], b"tops": [4], b"stop": [5, 6, 7], b"stops": [8], bytes([255, 1]): [9]}
    assert len(merged_states(sorted(words))) < 12  # a tree would need 18 states
    transducer = Transducer(build(words))
    asked = [*words, b"", b"t", b"tapss", b"xtap", b"sto", b"tap\0"]
    data = np.frombuffer(b"".join(asked), np.uint8)
    lengths = np.array(list(map(len, asked)))
    places = transducer.find(data, np.cumsum(lengths) - lengths, lengths)
    found = [transducer.numbers[transducer.bounds[p]:transducer.bounds[p + 1]].tolist() if p >= 0 else None for p in places]
    assert found == [*words.values(), *[None] * 6]


def test_transducer_of_many_random_words():
    random = np.random.default_rng(5)
    words = {bytes(random.integers(97, 103, random.integers(1, 9), np.uint8)): [i, i + 1] for i in range(20_000)}
    transducer = Transducer(build(words))
    asked = list(words)
    lengths = np.array(list(map(len, asked)))
    places = transducer.find(np.frombuffer(b"".join(asked), np.uint8), np.cumsum(lengths) - lengths, lengths)
    assert [transducer.numbers[transducer.bounds[p]] for p in places] == [ids[0] for ids in words.values()]


def test_empty_lexicon():
    transducer = Transducer(build({}))
    assert transducer.find(np.frombuffer(b"ab", np.uint8), np.array([0, 0]), np.array([2, 0])).tolist() == [-1, -1]


def test_ids_are_those_of_the_library(tokenizer, encoder):
    assert encoder.encode(pa.array(TEXTS)).to_pylist() == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("abst'’.,<|> \ṉ́ÉéßÀ×÷1Ⅷ\xa0"), st.characters(exclude_categories=["Cs"])), max_size=12), max_size=5))
def test_ids_of_random_texts(tokenizer, encoder, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_columns_with_odd_rows_and_clashing_names(spark, tokenizer):
    docs = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids array<int>").repartition(3)
    lexicon = word_bpe.share_lexicon(spark, word_bpe.compile_lexicon(word_bpe.frequent_words(docs, words=50)))
    rows = docs.withColumn("tokens", word_bpe.encode("text", lexicon)).withColumn("back", word_bpe.decode("tokens")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.tokens, row.ids) == (ids, [1])
        assert row.back == tokenizer.decode(ids, skip_special_tokens=False)


def test_unknown_and_null_ids_and_empty_tables(spark, tokenizer):
    ids = spark.createDataFrame([(0, None), (1, []), (2, [320, 999_999, -1, 321]), (3, [-5])], "id int, ids array<int>")
    rows = dict(ids.select("id", word_bpe.decode("ids")).collect())
    assert rows == {0: "", 1: "", 2: tokenizer.decode([320, 321]), 3: ""}
    assert word_bpe.frequent_words(spark.createDataFrame([], "text string")) == []
    assert ids.limit(0).select(word_bpe.decode("ids")).count() == 0


def test_frequent_words_are_ranked_over_all_texts(spark):
    docs = spark.createDataFrame([("b b, b c",), ("C, it's a c!",), (None,), ("c " + "z" * 50 + " <|a|>",)], "text string")
    assert word_bpe.frequent_words(docs, words=3) == ["c", "b", ","]


def test_digests_of_all_documents(spark, tokenizer):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = dict(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect())
    rows = word_bpe.token_report(spark, root).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()

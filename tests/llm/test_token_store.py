import os
import zlib

import numpy as np
import tokenizers
from pyspark.sql import functions as F

from svodka.llm import token_store
from svodka.session import work_path

# Texts made up for the test.
TEXTS = ["", None, "Hello, World! it's 12345 o'clock.", "ÉCOLE Été «мир». naïve—word.", "a\x01b\x1cc \x85 d\xa0e",
         "word " * 4000, "x" * 3000, "same text", "same text", "$$$ end.' 'll can'T. a<|endoftext|>b<|EndOfText|>", "école É."]


def expected(text):
    tokenizer = tokenizers.Tokenizer.from_file(os.path.expandvars(token_store.TOKENIZER_FILE))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_store.END_ID]


def test_store_round_trip_and_single_document(spark, monkeypatch):
    monkeypatch.setattr(token_store, "PACK_BYTES", 60)
    docs = spark.createDataFrame([(i * 7, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, start int")
    path = work_path(spark, "tokens")
    token_store.write_store(docs.repartition(3), path)
    start = 0
    rows = sorted(token_store.read_store(spark, path).collect())
    assert [r.id for r in rows] == [i * 7 for i in range(len(TEXTS))]
    for row, text in zip(rows, TEXTS, strict=True):
        assert np.frombuffer(row.tokens, "<u4").tolist() == expected(text), text
        assert row.start == start
        start += len(row.tokens) // 4
    assert token_store.read_document(spark, path, 14).tolist() == expected(TEXTS[2])
    assert token_store.read_document(spark, path, 0).tolist() == [token_store.END_ID]
    assert token_store.read_document(spark, path, 15) is None


def test_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "b"), (3, "d"), (3, "c"), (None, None)], "doc_id long, text string")
    path = work_path(spark, "tokens")
    token_store.write_store(docs, path)
    rows = token_store.read_store(spark, path).orderBy("start").collect()
    assert [r.id for r in rows] == [None, None, 3, 3]
    assert [np.frombuffer(r.tokens, "<u4").tolist() for r in rows] == [expected(t) for t in (None, "b", "c", "d")]


def test_empty_table(spark):
    path = work_path(spark, "tokens")
    token_store.write_store(spark.createDataFrame([], "doc_id long, text string"), path)
    assert token_store.read_store(spark, path).count() == 0


def test_all_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = token_store.stored_token_report(spark, root).orderBy("doc_id").collect()
    texts = dict(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect())
    assert [r.doc_id for r in rows] == sorted(texts)
    start = 0
    for r in rows:
        ids = np.array(expected(texts[r.doc_id]), "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_dictionary_sample_covers_the_table(spark):
    docs = spark.range(20_000).select("id", F.lit("x").alias("text"))
    ids = [r.id for r in token_store.dictionary_sample(docs).collect()]
    assert len(set(ids)) == token_store.SAMPLE_DOCUMENTS
    assert all(60 < sum(i // 5000 == part for i in ids) < 140 for part in range(4))
    assert token_store.dictionary_sample(docs.limit(0)).count() == 0

import hashlib
import os

import numpy as np
from pyspark.sql import functions as F

from svodka.llm import byte_bpe

# Texts made up for the test.
TEXTS = ["", None, " ", "it's  a   test\n\n of 123 !!", "Привет, мир <|endoftext|>", "naïve café x \x1c y",
         "word " * 3000, "a" * 5000, " " * 5000 + "x", "x\n" * 4000, "same", "same"]


def test_round_trip_with_odd_texts_and_clashing_columns(spark):
    docs = spark.createDataFrame([(i, t, "x", b"y") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, encoding string, ids binary")
    encoding = byte_bpe.load_encoding(byte_bpe.RANK_FILE)
    rows = docs.withColumn("tokens", byte_bpe.encode("text")).withColumn("back", byte_bpe.decode("tokens")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.tokens, "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(row.back) == text.encode()
        assert (row.encoding, row.ids) == ("x", b"y")


def test_pieces_of_long_texts_have_the_ids_of_the_whole():
    encoding = byte_bpe.load_encoding(byte_bpe.RANK_FILE)
    for text in filter(None, TEXTS):
        for size in (1, 2, 7, 50):
            pieces = list(byte_bpe.split_long(text, size))
            assert "".join(pieces) == text
            assert [i for p in pieces for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


def test_runs_of_white_space_are_one_match(monkeypatch):
    encoding = byte_bpe.load_encoding(byte_bpe.RANK_FILE)
    monkeypatch.setattr(byte_bpe, "LONG_GAP", 3)
    for text in ("a   b", "   ", " \n\t\u2003\xa0x  \x1c   ", "a    \n", "é     'll  \n\n\n\n7", *filter(None, TEXTS[:8])):
        assert np.frombuffer(byte_bpe.encode_text(encoding, text), "<u4").tolist() == encoding.encode_ordinary(text)


def test_millions_of_spaces(spark):
    texts = spark.createDataFrame([(" " * 5_000_000 + "x",), ("y" + "\n" * 1_000_000,)], "text string")
    rows = texts.select("text", byte_bpe.encode_checked("text").alias("found")).select("text", "found.*", byte_bpe.decode("found.ids").alias("back")).collect()
    assert all(r.exact and bytes(r.back).decode() == r.text for r in rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert docs.select(byte_bpe.decode(byte_bpe.encode("text"))).count() == 0


def test_digests_of_all_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = byte_bpe.token_round_trip(spark, root).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    for r in rows:
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
        assert r.n_tokens > 0 or not texts[r.doc_id]

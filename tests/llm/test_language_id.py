import os

import pytest
from pyspark.sql import functions as F

from svodka.llm import language_id


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang", F.length("text").alias("n"))
    rows = language_id.language_report(spark, root).join(truth, "doc_id").collect()
    assert len(rows) == truth.count()
    held_out = [r for r in rows if r.held_out and r.lang]
    assert 0.2 < len(held_out) / len(rows) < 0.3
    assert sum(r.lang_pred == r.lang for r in held_out) / len(held_out) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(r.rejected for r in rows) / len(rows) < 0.005


def test_odd_texts(spark):
    # Sentences and noise made up for the test.
    english, german = "the cat and the other cat were there", "der hund und die katze schlafen nicht"
    labelled = spark.createDataFrame([(english, "en"), (english + " too", "en"), (german, "de"), (None, "de"), ("x", None)],
                                     "text string, lang string")
    texts = [None, "", " 12 !?", "…—", "The cat", "Die Katze", "жъ щыщыщ", english * 40000, english]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, language string")
    found = {r.doc_id: r.found for r in docs.select("*", language_id.identify("text", language_id.fit(labelled)).alias("found")).collect()}
    assert [found[i].language for i in range(6)] == ["und"] * 4 + ["en", "de"]
    assert all(found[i].rejected and found[i].score == 0 for i in range(4))
    assert found[6].rejected and not found[4].rejected
    assert found[7].language == found[8].language == "en"
    nothing = docs.select(language_id.identify("text", language_id.fit(labelled.limit(0))).alias("found"))
    assert {r.found.language for r in nothing.collect()} == {"und"}
    assert docs.limit(0).select(language_id.identify("text", language_id.fit(labelled))).count() == 0


@pytest.mark.parametrize("unknown", ["en", "de", "es"])
def test_long_texts_in_an_unknown_language_are_rejected(spark, unknown):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).where("lang is not null")
    learned = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    model = language_id.fit(docs.where(learned & (F.col("lang") != unknown)))
    others = docs.where(~learned).select("lang", F.length("text").alias("n"), language_id.identify("text", model)["rejected"].alias("rejected"),
                                         language_id.identify(F.substring("text", 1, 60), model)["rejected"].alias("short_rejected")).collect()
    share = lambda flags: sum(flags) / len(flags)
    assert share([r.rejected for r in others if r.lang == unknown and r.n > 500]) > 0.9
    assert share([r.rejected for r in others if r.lang != unknown]) < 0.01
    assert share([r.short_rejected for r in others if r.lang != unknown]) < 0.03

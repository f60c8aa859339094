import os

import numpy as np
import pyarrow as pa

from svodka.llm import quality_classifier as quality


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = quality.quality_report(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id", "left").collect()
    assert len(rows) == spark.read.parquet(f"{root}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    for label in (0, 1):
        held_out = [r for r in rows if r.held_out and r.quality == label]
        assert sum(r.predicted == label for r in held_out) / len(held_out) > 0.95


def test_places_follow_the_texts():
    texts = ["a b", None, "a, a", "", "b"]  # made up for the test
    together, bounds = quality.features(pa.array(texts))
    for i, text in enumerate(texts):
        alone, _ = quality.features(pa.array([text], pa.string()))
        assert np.array_equal(together[bounds[i]:bounds[i + 1]], alone)
    assert np.diff(bounds).tolist() == [3, 0, 5, 0, 1]


def test_odd_rows(spark):
    # Texts and labels made up for the test.
    docs = spark.createDataFrame([(1, "good text here", "x"), (2, "$$ $$ $$ bad", "x"), (3, None, "x"), (3, "", "x"), (None, "good", "x"),
                                  (4, "$$ " * 200000, "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1), (9, 1)] + [(1, 1)] * 3, "doc_id long, quality int")
    weights = quality.fit(docs, labels)
    found = [(r.text, r.s) for r in docs.select("*", quality.score("text", weights).alias("s")).collect()]
    scores = dict(found)
    assert scores["good text here"] > scores["$$ $$ $$ bad"] and scores["$$ " * 200000] < scores["good text here"]
    assert scores[None] == scores[""]
    unlearned = quality.fit(docs, labels.limit(0))
    assert {r.s for r in docs.select(quality.score("text", unlearned).alias("s")).collect()} == {0.5}
    assert docs.limit(0).select(quality.score("text", weights)).count() == 0

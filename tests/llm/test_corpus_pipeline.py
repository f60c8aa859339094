import os

import numpy as np

import corpus_pipeline
from svodka.llm import byte_bpe, secret_scan


def test_stages_take_effect(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, encoding = docs.columns, byte_bpe.load_encoding(byte_bpe.RANK_FILE)
    texts = dict(docs.select("doc_id", "text").collect())
    sizes = [len(texts)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, root).collect(), docs.schema)
        assert docs.columns == columns
        sizes.append(docs.select("doc_id").distinct().count())
    assert sizes[1] > 0.99 * sizes[0] and sizes[2] < sizes[1] and sizes[3] == sizes[2]
    for row in docs.collect():
        assert row.text == secret_scan.remove_secrets(texts[row.doc_id]) and row.n_chars == len(row.text)
    for row in corpus_pipeline.tokenise(spark, docs, root).collect():
        assert row.exact and row.n_tokens == len(row.ids) // 4
        assert np.frombuffer(row.ids, "<u4").tolist() == encoding.encode_ordinary(secret_scan.remove_secrets(texts[row.doc_id]))


def test_run_with_odd_rows(spark, tmp_path):
    # Texts made up for the test.
    rows = [(1, None, "en", None, None), (2, "", "en", "a", 0), (3, "the cat sat there " * 20, "en", "a", 1), (4, "the cat sat there " * 20, None, None, 1),
            (None, "the other cat sat here too", "en", "b", 1), (6, "the last cat sat alone", "en", "b", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    done = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert done and all(r.exact for r in done) and {r.doc_id for r in done} <= {3, None, 6}
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0

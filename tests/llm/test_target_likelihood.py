import os
import re
from collections import defaultdict

from svodka.llm import target_likelihood as target


def counted(text):
    """The counts by plain loops."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    places = defaultdict(list)
    for i in range(len(words) - 4):
        places[tuple(words[i:i + 5])].append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(5)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated),
            len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_counts_and_verdicts(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = dict(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect())
    quality = dict(spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality").collect())
    rows = target.quality_rule_report(spark, root).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert tuple(r)[1:7] == counted(texts[r.doc_id]), r
        assert not (r.kept and r.base_failed)
    judged = [r for r in rows if not r.base_failed and r.doc_id in quality]
    for label in (0, 1):
        own = [r for r in judged if quality[r.doc_id] == label]
        assert sum(r.kept == bool(label) for r in own) / len(own) > 0.9


def test_odd_texts(spark):
    # Texts made up for the test.
    texts = [None, "", " \n \n", "a b c d e", "a b c d e a b c d e", "x " * 30, "é\x0bя\x0cw\r\n|é|\n|é|\n" * 3, "one two three\n" * 5000,
             " ".join(map(str, range(30000))), "a b c d e f a b c d e f g a b c d e"]
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)] + [(None, "q", "x", 7)],
                                 "doc_id int, text string, words string, kept int")
    for trusted in (docs.limit(0), docs.where("doc_id > 5").union(docs)):
        judged = target.judge(docs, target.bucket_weights(docs, trusted)).collect()
        assert len(judged) == len(texts) + 1
        for r in judged:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counted(r.row.text), r.row.doc_id
            assert r.row.words == "x" and r.row.kept == 7
    assert target.judge(docs.limit(0), target.bucket_weights(docs.limit(0), docs)).count() == 0

"""From raw documents to token ids: the corpus pipeline.

Documents in none of the known languages are dropped, one document of each group of near duplicates is
kept, credentials are masked, sources are brought to their target weights, and what is left is
tokenised. Every stage is written as Parquet and read again by the next one, so a failed run can go on
from the last table, and no stage is computed twice.

Texts that are null or have no letter are in no known language and are dropped by the first stage. Long texts
are worked on whole. Columns beyond those of the documents stay until the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from svodka.llm import byte_bpe, jaccard_join, language_id, mixing, secret_scan
from svodka.session import arrow_batches, set_arrow_batches, work_path


# Rows are whole documents, so the stages that work on texts in Python take fewer of them at a time than
# Spark's default. As stages are computed when they are written, this is a setting of the session.
BATCH_ROWS = 1000


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without the documents that are too far from every language; the languages are learned from `lang`."""
    set_arrow_batches(spark, BATCH_ROWS)
    found = language_id.identify("text", language_id.fit(docs))
    return docs.where(~found["rejected"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return jaccard_join.one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    set_arrow_batches(spark, BATCH_ROWS)
    return docs.withColumn("text", secret_scan.without_secrets("text")).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mixing.mix(docs)


def tokenise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids as little-endian unsigned 32-bit integers; `exact` tells that they decode to the text."""
    set_arrow_batches(spark, BATCH_ROWS)
    tokens = docs.select("doc_id", "lang", "source", byte_bpe.encode_checked("text").alias("tokens"))
    return tokens.select("doc_id", "lang", "source", "tokens.ids", (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
                         "tokens.exact")


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in `root`; returns the last stage's table."""
    folder = work_path(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    with arrow_batches(spark, BATCH_ROWS):  # the stages' own setting ends here
        for number, (_, stage) in enumerate(STAGES):
            stage(spark, docs, root).write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
    return docs

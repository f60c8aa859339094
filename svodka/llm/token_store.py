"""A compressed store of token ids with access to single documents.

Documents are tokenised with a local tokenizer file of the tokenizers library. Each document's id
array is a zstandard frame of its own, compressed with one dictionary shared by all documents, so
short documents compress well and any document can be read without its neighbours.

The store is a folder that Spark writes and reads, on any file system:

`packs`
    one row per pack of consecutive documents, about `PACK_BYTES` each: the frames joined into
    `frames`, the offset index (`ids` of the documents, `ends` of their frames, `counts` of their
    tokens), `first_id` and `last_id`, `start` (tokens of the shard before the pack) and `dictionary_hash`.
`dictionary`
    the dictionary and its hash.

Documents are stored in ascending order of their id, nulls first, rows with one id in order of
their text. Defined results: a null text is stored like an empty one, as the end id alone; an
empty table gives an empty store.

The dictionary is trained on the first `SAMPLE_BYTES` of the ids of at most `SAMPLE_DOCUMENTS` documents, chosen from
the whole table by a hash of their id; a smaller sample is the dictionary itself. It affects only the size of the
store, never what is read from it.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tokenizers
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from svodka.session import work_path

TOKENIZER_FILE = "$TOKENIZER_DIR/word_bpe_49k.json"
END_ID = 1
SAMPLE_DOCUMENTS = 400
SAMPLE_BYTES = 16_384
DICTIONARY_BYTES = 65_536
PACK_BYTES = 4_000_000
CACHED_WORDS = 1_000_000
PIECE_BYTES = 1_000_000

PACK_SCHEMA = ("shard int, pack int, start long, n_tokens long, dictionary_hash string, first_id long, last_id long, "
               "ids array<long>, ends array<long>, counts array<long>, frames binary")

_GAP = re.compile(rb"[\t-\r ]")
_WORD_AND_MARKS = re.compile(rb"([a-z0-9]+)([!-/:-@\[-`{-~]+)")


class WordIds(dict):
    """Token ids of words, as bytes. The tokenizer drops white space and ignores case, and none of
    its tokens spans white space, so a text's ids are those of its words. The strings of special tokens get the
    ids of those tokens, in this case only. At most `CACHED_WORDS` words are remembered."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = tokenizers.Tokenizer.from_file(os.path.expandvars(path))
        self.special = {token.content: np.array([i], "<u4").tobytes() for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.special_strings = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.tokenizer.encode_special_tokens = True  # in lower case they are ordinary text

    def __missing__(self, word: bytes) -> bytes:
        if parts := _WORD_AND_MARKS.fullmatch(word):
            ids = self[parts[1]] + self[parts[2]]
        else:
            ids = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        text, start, parts = text or "", 0, []
        if not any(special in text for special in self.special):
            return self._encode(text)
        for special in self.special_strings.finditer(text):
            parts += self._encode(text[start:special.start()]), self.special[special[0]]
            start = special.end()
        return b"".join([*parts, self._encode(text[start:])])

    def _encode(self, text: str) -> bytes:
        data, start, parts = text.encode().lower(), 0, []
        while start < len(data):
            gap = _GAP.search(data, start + PIECE_BYTES)
            end = gap.start() if gap else len(data)
            parts += map(self.__getitem__, data[start:end].split())
            start = end
        return b"".join(parts)


@functools.lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def encode(text: Column | str, tokenizer_file: str = TOKENIZER_FILE, end_id: int = END_ID) -> Column:
    """The token ids of a text column and the end id: little-endian unsigned 32-bit integers."""

    @F.arrow_udf("binary")
    def encode_column(texts: pa.Array) -> pa.Array:
        words, end = word_ids(tokenizer_file), np.array([end_id], "<u4").tobytes()
        return pa.array((words.encode(text.as_py()) + end for text in texts), pa.binary())

    return encode_column(text)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary; with too few samples to train one, the samples themselves."""
    if sum(map(len, samples)) >= 8 * DICTIONARY_BYTES and len(samples) >= 50:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    return b"".join(samples)[-DICTIONARY_BYTES:]


def _dictionary_hash(dictionary: bytes) -> str:
    return hashlib.sha256(dictionary).hexdigest()


def dictionary_sample(docs: DataFrame) -> DataFrame:
    """At most `SAMPLE_DOCUMENTS` rows of `docs`, those with the smallest hashes of their `id`."""
    place = F.xxhash64("id")
    last = docs.select(place.alias("place")).orderBy("place").limit(SAMPLE_DOCUMENTS).agg(F.max("place")).first()[0]
    return docs.where(place <= F.lit(last).cast("long")).limit(SAMPLE_DOCUMENTS)


def write_store(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text",
                tokenizer_file: str = TOKENIZER_FILE) -> None:
    """Tokenise `docs` and write them as a store in the new folder `path`."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sample = dictionary_sample(docs).select(F.substring(encode("text", tokenizer_file), 1, SAMPLE_BYTES))
    dictionary = train_dictionary([bytes(row[0]) for row in sample.collect()])
    dictionary_hash = _dictionary_hash(dictionary)
    spark.createDataFrame([(dictionary_hash, dictionary)], "hash string, dictionary binary").coalesce(1) \
        .write.parquet(f"{path}/dictionary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(tokenizer_file), np.array([END_ID], "<u4").tobytes()
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        shard, number, start = 0, 0, 0
        ids, ends, counts, frames, size = [], [], [], [], 0

        def row() -> pa.RecordBatch:
            known = [i for i in ids if i is not None] or [None]
            values = (shard, number, start, sum(counts), dictionary_hash, known[0], known[-1], ids, ends, counts, b"".join(frames))
            types = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(),
                     *[pa.list_(pa.int64())] * 3, pa.binary())
            return pa.record_batch([pa.array([v], t) for v, t in zip(values, types, strict=True)],
                                   [c.split()[0] for c in PACK_SCHEMA.split(", ")])

        for batch in batches:
            for shard_of_row, doc, text in zip(*batch.columns, strict=True):
                shard = shard_of_row.as_py()
                tokens = words.encode(text.as_py()) + end
                frames.append(compressor.compress(tokens))
                size += len(frames[-1])
                ids.append(doc.as_py())
                ends.append(size)
                counts.append(len(tokens) // 4)
                if size >= PACK_BYTES:
                    yield row()
                    number, start = number + 1, start + sum(counts)
                    ids, ends, counts, frames, size = [], [], [], [], 0
        if ids:
            yield row()

    (docs.repartitionByRange("id").sortWithinPartitions("id", "text")
     .select(F.spark_partition_id().alias("shard"), "id", "text")
     .mapInArrow(pack, PACK_SCHEMA).write.parquet(f"{path}/packs"))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: `id`, `start` (tokens of all documents before it), `tokens` (binary)."""
    packs = spark.read.schema(PACK_SCHEMA).parquet(f"{path}/packs")
    stored = spark.read.parquet(f"{path}/dictionary").first()
    dictionary, dictionary_hash = bytes(stored["dictionary"]), stored["hash"]
    if _dictionary_hash(dictionary) != dictionary_hash:
        raise ValueError(f"the dictionary of {path} is damaged")
    # one row for each shard, of which there are as many as shuffle partitions
    totals = packs.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for pack in batch.to_pylist():
                if pack["dictionary_hash"] != dictionary_hash:
                    raise ValueError(f"a pack of {path} needs the dictionary {pack['dictionary_hash']}")
                frames, counts = memoryview(pack["frames"]), np.array(pack["counts"], np.int64)
                starts = pack["start"] + np.concatenate([[0], np.cumsum(counts)[:-1]])
                tokens = [reader.decompress(frames[a:b]) for a, b in zip([0, *pack["ends"]], pack["ends"], strict=False)]
                yield pa.record_batch([pa.array(pack["ids"], pa.int64()), pa.array(starts, pa.int64()),
                                       pa.array(tokens, pa.binary())], ["id", "start", "tokens"])

    return (packs.join(F.broadcast(shards), "shard")
            .select("dictionary_hash", "ids", "ends", "counts", "frames", (F.col("start") + F.col("shard_start")).alias("start"))
            .mapInArrow(unpack, "id long, start long, tokens binary"))


def read_document(spark: SparkSession, path: str, doc_id: int) -> np.ndarray | None:
    """The token ids of one document. Packs of other ids are skipped, and only the document's frame is decompressed."""
    place = F.array_position("ids", F.lit(doc_id).cast("long")).cast("int")
    found = (spark.read.schema(PACK_SCHEMA).parquet(f"{path}/packs")
             .where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id) & F.array_contains("ids", doc_id))
             .withColumn("place", place)
             .withColumn("begin", F.when(F.col("place") > 1, F.element_at("ends", F.greatest(F.col("place") - 1, F.lit(1)))).otherwise(0))
             .select(F.substring("frames", F.col("begin").cast("int") + 1,
                                 (F.element_at("ends", F.col("place")) - F.col("begin")).cast("int"))).first())
    if found is None:
        return None
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()["dictionary"])
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    return np.frombuffer(reader.decompress(bytes(found[0])), "<u4")


def stored_token_report(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a token store, read it back, and list each document's place and checksum."""
    path = work_path(spark, "tokens")
    write_store(spark.read.parquet(f"{root}/documents.parquet"), path)
    return read_store(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))

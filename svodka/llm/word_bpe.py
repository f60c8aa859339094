"""BPE with word ends: texts to token ids and back, with a lexicon of the corpus's frequent words.

The tokenizer file is one of the tokenizers library whose model drops white space and ignores case. None
of its tokens spans white space, so a text's ids are those of its units. A unit is a run of letters and
digits or a run of marks; text between white space stays whole where marks and letters depend on each other:
with an apostrophe, with the start of a special token, or with a character outside Latin-1 letters.

The most frequent words of the corpus are merged once and compiled into a minimal transducer
(`svodka.llm.word_automaton`) that leads to their ids. It is written to the shared work folder, sent to
every machine once, and mapped into memory there. Units that it lacks are merged one by one by the library,
so the lexicon affects speed, never ids.

Defined results: a null text is encoded like an empty one (no ids), and null ids decode to an empty text.
The strings of special tokens get the ids of those tokens. Ids outside the vocabulary decode to nothing.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from svodka.llm.word_automaton import Transducer, build
from svodka.llm.words import slices, utf8_buffer
from svodka.session import cut_lineage, work_path

TOKENIZER_FILE = "$TOKENIZER_DIR/word_bpe_49k.json"
LEXICON_WORDS = 1 << 17
LONGEST_WORD = 40
CACHED_UNITS = 200_000
SLICE_TOKENS = 1 << 20

# As units are formed below. Units with "<" never enter the lexicon, as case matters to special tokens.
FREQUENT_UNIT = r"(?<!\S)[^\s']*+'\S*|[a-z0-9ß-öø-ÿ]+|[!-/:-@\[-`{-~]+"
LEXICON_UNIT = r"^[!-;=-~ß-öø-ÿ]+$"

_SPACE, _LETTER, _MARK = 0, 1, 2
_KINDS = np.full(256, _MARK, np.uint8)
_KINDS[[*range(9, 14), 32]] = _SPACE
_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = _LETTER
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LATIN = 0xC3  # the first byte of U+00C0 to U+00FF


def units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the units of texts start, their lengths, and the bytes in lower case."""
    none = np.zeros(0, np.int64)
    if not len(data):
        return none, none, data
    kinds, lower = _KINDS[data], _LOWER[data]
    latin = np.zeros(len(data), bool)
    latin[1:] = data[:-1] == _LATIN
    sign = latin & ((data == 0x97) | (data == 0xB7))  # the signs for times and divided by are no letters
    lower[latin & (data < 0x9F) & ~sign] += 32
    joins = (data == ord("'")) | ((data >= 128) & ~latin & (data != _LATIN)) | sign
    joins[:-1] |= (data[:-1] == ord("<")) & (data[1:] == ord("|"))

    inside = kinds != _SPACE
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = inside[begins]
    stretch = np.cumsum(first, dtype=np.int32) - 1
    whole = np.zeros(max(int(stretch[-1]) + 1, 1), bool)
    whole[stretch[joins]] = True
    changes = np.zeros(len(data), bool)
    changes[1:] = kinds[1:] != kinds[:-1]
    first |= inside & changes & ~whole[stretch]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1 - starts, lower


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class Encoder:
    def __init__(self, tokenizer_file: str, lexicon: np.ndarray):
        self.tokenizer = load_tokenizer(tokenizer_file)
        self.lexicon = Transducer(lexicon)
        self.merged: dict[bytes, list[int]] = {}

    def merge(self, unit: bytes) -> list[int]:
        """The ids of a unit that the lexicon lacks; at most `CACHED_UNITS` are remembered."""
        ids = self.merged.get(unit)
        if ids is None:
            ids = self.tokenizer.encode(unit.decode(), add_special_tokens=False).ids
            if len(self.merged) >= CACHED_UNITS:
                self.merged.clear()
            if len(unit) <= LONGEST_WORD:
                self.merged[unit] = ids
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = utf8_buffer(texts)
        starts, lengths, lower = units(data, offsets)
        places = self.lexicon.find(lower, starts, lengths)
        unseen = np.flatnonzero(places < 0)
        raw = data.tobytes()
        merged = [self.merge(raw[a:b]) for a, b in zip(starts[unseen].tolist(), (starts + lengths)[unseen].tolist(), strict=True)]
        known, bounds = self.lexicon.numbers, self.lexicon.bounds
        firsts, counts = bounds[places].astype(np.int64), np.diff(bounds, append=0)[places].astype(np.int64)
        counts[unseen] = list(map(len, merged))
        firsts[unseen] = len(known) + np.cumsum(counts[unseen]) - counts[unseen]
        extra = np.fromiter((i for ids in merged for i in ids), np.int32)
        ids = np.concatenate([known, extra])[spread(firsts, counts)]
        ends = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))


def load_tokenizer(path: str) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_file(os.path.expandvars(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_file: str, lexicon_file: str) -> Encoder:
    return Encoder(tokenizer_file, np.load(SparkFiles.get(lexicon_file), mmap_mode="r"))


def frequent_words(texts: DataFrame, text_column: str = "text", words: int = LEXICON_WORDS) -> list[str]:
    """The most frequent units over all texts that a lexicon can hold, in lower case.

    Words are first counted by the size of their counts, so that tasks send the driver few that don't enter the lexicon."""
    found = texts.select(F.explode(F.regexp_extract_all(F.lower(text_column), F.lit(FREQUENT_UNIT), F.lit(0))).alias("word"))
    counts = found.where(F.length("word") <= LONGEST_WORD).groupBy("word").count().where(F.col("word").rlike(LEXICON_UNIT))
    counts = cut_lineage(counts.withColumn("size", F.floor(8 * F.log2("count"))))
    least, more = 0, 0
    for size, here in counts.groupBy("size").agg(F.count("*")).orderBy(F.desc("size")).collect():
        least, more = size, more + here
        if more >= words:
            break
    top = counts.where(F.col("size") >= least).orderBy(F.desc("count"), "word").limit(words)
    return [row.word for row in top.select("word").collect()]


def compile_lexicon(words: list[str], tokenizer_file: str = TOKENIZER_FILE) -> np.ndarray:
    """The transducer from words to their token ids."""
    tokenizer = load_tokenizer(tokenizer_file)
    return build({word.encode(): tokenizer.encode(word, add_special_tokens=False).ids for word in words})


def share_lexicon(spark: SparkSession, lexicon: np.ndarray) -> str:
    """Write a lexicon to the shared work folder and have Spark copy it to every machine; returns its file name there."""
    path = work_path(spark, "lexicon") + ".npy"
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    with pa.BufferOutputStream() as buffer:
        np.save(buffer, lexicon)
        data = buffer.getvalue().to_pybytes()
    file = place.getFileSystem(spark._jsc.hadoopConfiguration()).create(place)
    file.write(bytearray(data))
    file.close()
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode(text: Column | str, lexicon_file: str, tokenizer_file: str = TOKENIZER_FILE) -> Column:
    """The token ids of a text column, with a lexicon that `share_lexicon` has sent out."""

    @F.arrow_udf("array<int>")
    def encode_column(texts: pa.Array) -> pa.Array:
        encoder = _encoder(tokenizer_file, lexicon_file)
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *map(encoder.encode, slices(texts))])

    return encode_column(text)


@functools.lru_cache(maxsize=2)
def _token_bytes(tokenizer_file: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens with a space after each, and where each one starts."""
    tokenizer = load_tokenizer(tokenizer_file)
    texts = [tokenizer.id_to_token(i) for i in range(max(tokenizer.get_vocab().values()) + 1)]
    parts = [f"{text} ".encode() if text is not None else b"" for text in texts]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])


def _slices_of_ids(ids: pa.Array) -> Iterator[pa.Array]:
    ends, start = ids.offsets.to_numpy(), 0
    while start < len(ids):
        end = max(start + 1, int(np.searchsorted(ends, ends[start] + SLICE_TOKENS, "right")) - 1)
        yield ids.slice(start, end - start)
        start = end


def _join_tokens(ids: pa.Array, tokenizer_file: str) -> pa.Array:
    data, starts = _token_bytes(tokenizer_file)
    offsets = ids.offsets.to_numpy().astype(np.int64)
    values = ids.values.to_numpy()[offsets[0]:offsets[-1]]
    values = np.where((values >= 0) & (values < len(starts) - 1), values, len(starts) - 1)
    lengths = np.diff(starts, append=starts[-1])[values]
    ends = np.concatenate([[0], np.cumsum(lengths)])[offsets - offsets[0]]
    filled = np.diff(ends) > 0
    joined = np.delete(data[spread(starts[values], lengths)], ends[1:][filled] - 1)  # no space after the last token
    ends[1:] -= np.cumsum(filled)
    return pa.Array.from_buffers(pa.large_string(), len(ids), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(joined)]).cast(pa.string())


def decode(ids: Column | str, tokenizer_file: str = TOKENIZER_FILE) -> Column:
    """The tokens of an array column of ids, joined by spaces, as the library decodes with such a tokenizer."""

    @F.arrow_udf("string")
    def decode_column(columns: pa.Array) -> pa.Array:
        columns = columns.fill_null([])
        return pa.concat_arrays([pa.array([], pa.string()), *(_join_tokens(part, tokenizer_file) for part in _slices_of_ids(columns))])

    return decode_column(ids)


def token_report(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with a lexicon of the corpus and decode it again, with digests of both."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    lexicon = share_lexicon(spark, compile_lexicon(frequent_words(docs)))
    encoded = docs.select("doc_id", encode("text", lexicon).alias("ids"))
    decoded = encoded.select("doc_id", "ids", decode("ids").alias("decoded"))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

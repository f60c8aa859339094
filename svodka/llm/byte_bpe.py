"""Byte-level BPE: texts to token ids and back, with the tiktoken library and a local rank file.

A rank file holds one base64 token and its id per line. Its path may name environment variables;
they are resolved in the process that opens the file, so each worker reads its own copy.

Texts longer than `PIECE_CHARS` are encoded in pieces. A piece ends only where a character that is
not white space is followed by white space: no match of the split pattern spans such a place, so
the ids are those of the whole text. Runs of `LONG_GAP` white space characters and more, which would exhaust the
pattern's stack, are encoded as what they are: one match, but for a last character that belongs to what follows.

Defined results: a null text is encoded like an empty one (no ids), null ids decode to no bytes.
Special tokens are never produced; their strings are ordinary text. Decoding returns raw bytes, as
a slice of ids need not end at a character boundary.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

RANK_FILE = "$TOKENIZER_DIR/byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 200_000
LONG_GAP = 50_000

_SAFE_END = re.compile(r"(?<=[^\s\x85\xa0])(?=[ \n\t])")
_GAP = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


@functools.lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    with open(os.path.expandvars(path), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def split_long(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Consecutive pieces of at least `size` characters, cut only at safe places."""
    start = 0
    while len(text) - start > size and (end := _SAFE_END.search(text, start + size)):
        yield text[start:end.start()]
        start = end.start()
    yield text[start:]


def token_ids(encoding: tiktoken.Encoding, text: str) -> Iterator[list[int]]:
    """The ids of a text, in parts."""
    start = 0
    for gap in re.finditer(_GAP + "{%d,}" % LONG_GAP, text) if len(text) >= LONG_GAP else ():
        end = gap.end() - (gap.end() < len(text))
        yield from map(encoding.encode_ordinary, split_long(text[start:gap.start()]))
        yield encoding._encode_single_piece(text[gap.start():end])
        start = end
    yield from map(encoding.encode_ordinary, split_long(text[start:]))


def encode_text(encoding: tiktoken.Encoding, text: str | None) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return b"".join(np.array(ids, "<u4").tobytes() for ids in token_ids(encoding, text or ""))


def encode(text: Column | str, rank_file: str = RANK_FILE) -> Column:
    """The token ids of a text column as binary: little-endian unsigned 32-bit integers."""

    @F.arrow_udf("binary")
    def encode_column(texts: pa.Array) -> pa.Array:
        encoding = load_encoding(rank_file)
        return pa.array((encode_text(encoding, text.as_py()) for text in texts), pa.binary())

    return encode_column(text)


def encode_checked(text: Column | str, rank_file: str = RANK_FILE) -> Column:
    """`ids` as `encode` gives them, and `exact`: whether they decode to the text."""

    @F.arrow_udf("ids binary, exact boolean")
    def encode_column(texts: pa.Array) -> pa.Array:
        encoding, ids, exact = load_encoding(rank_file), [], []
        for text in texts:
            text = text.as_py() or ""
            ids.append(encode_text(encoding, text))
            exact.append(encoding.decode_bytes(np.frombuffer(ids[-1], "<u4").tolist()) == text.encode())
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(exact, pa.bool_())], ["ids", "exact"])

    return encode_column(text)


def decode(ids: Column | str, rank_file: str = RANK_FILE) -> Column:
    """The raw bytes that a column of binary token ids stands for."""

    @F.arrow_udf("binary")
    def decode_column(columns: pa.Array) -> pa.Array:
        encoding = load_encoding(rank_file)
        return pa.array((encoding.decode_bytes(np.frombuffer(ids.as_py() or b"", "<u4").tolist()) for ids in columns),
                        pa.binary())

    return decode_column(ids)


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode its ids again, with digests of both, to verify a token store."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    encoded = docs.select("doc_id", encode("text").alias("ids"))
    decoded = encoded.select("doc_id", "ids", decode("ids").alias("bytes"))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )

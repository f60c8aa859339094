"""Finding and removing credentials in texts.

One pass of an Aho-Corasick automaton finds the places where a keyword or token prefix occurs. Only
there is the kind's regular expression tried, anchored at the keyword, so its matches are those of a
search over the whole text. Bare hexadecimal keys have no keyword and are searched directly.
Tokens that carry a checksum are kept only if it holds.

Kinds, in the order in which spans with the same start are listed:

assign  a value of six or more characters given to a password, secret, token or API key
access  an access key id, AKIA and capitals or digits, 20 characters or more
hex     a run of 24 or more lower-case hexadecimal digits
github  a GitHub token whose last six characters are the checksum of the thirty before them
npm     an npm token, built in the same way

Spans are half-open and count code points. Matches of one kind never overlap; spans of different
kinds may. A null or empty text has no spans, and stays as it is when secrets are removed.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_type

KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = KINDS[:3]
MASK = "[SECRET]"

_HEX = re.compile(rb"[0-9a-f]{24,}")
_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_CHECKED = re.compile(rb"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_KEYWORDS = {"assign": ("password", "passwd", "secret", "token", "apikey", "api_key"), "access": ("akia",),
             "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), "npm": ("npm_",)}
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))


@functools.lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in _KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def checksum(body: bytes) -> str:
    """The CRC-32 of a token's body as six base-62 digits."""
    value, digits = zlib.crc32(body), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


def _match(kind: str, data: bytes, start: int) -> tuple[int, bool]:
    """The end of the kind's match at `start` (or `start` itself), and whether it is a secret."""
    if kind == "assign":
        found = _ASSIGN.match(data, start)
        return (found.end(), len(found[2]) >= 6) if found else (start, False)
    if kind == "access":
        found = _ACCESS.match(data, start)
        return (found.end(), len(found[0]) >= 20) if found else (start, False)
    found = _CHECKED.match(data, start)
    return (found.end(), checksum(found[1]) == found[2].decode()) if found else (start, False)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then by kind."""
    data = (text or "").encode()
    spans = [("hex", found.start(), found.end()) for found in _HEX.finditer(data)]
    done = dict.fromkeys(_KEYWORDS, 0)
    # one character for each byte, so that positions stay those of the bytes
    for last, (kind, length) in _automaton().iter(data.lower().decode("latin-1")):
        start = last - length + 1
        if start >= done[kind]:
            done[kind], secret = _match(kind, data, start)
            if secret:
                spans.append((kind, start, done[kind]))
    if spans and len(data) != len(text):
        characters, seen = {}, (0, 0)
        for place in sorted({p for span in spans for p in span[1:]}):
            seen = (place, seen[1] + len(data[seen[0]:place].decode()))
            characters[place] = seen[1]
        spans = [(kind, characters[start], characters[end]) for kind, start, end in spans]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def remove_secrets(text: str | None) -> str | None:
    """The text with a mask in place of each secret; secrets that overlap share one mask."""
    def parts() -> Iterator[str]:
        end = 0
        for _, start, stop in find_secrets(text):
            if start >= end:
                yield text[end:start]
                yield MASK
            end = max(end, stop)
        yield text[end:]

    return "".join(parts()) if text else text


@F.arrow_udf(SPANS)
def secret_spans(texts: pa.Array) -> pa.Array:
    return pa.array(([dict(zip(("kind", "start", "end"), span, strict=True)) for span in find_secrets(text.as_py())]
                     for text in texts), to_arrow_type(SPANS))


@F.arrow_udf(T.StringType())
def without_secrets(texts: pa.Array) -> pa.Array:
    return pa.array((remove_secrets(text.as_py()) for text in texts), pa.string())


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Count and place the secrets of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", secret_spans("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return docs.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"))

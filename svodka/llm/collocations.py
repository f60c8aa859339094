"""Phrases whose words occur together more often than by chance, per group of texts (a language, say).

Texts are cut into pieces at punctuation and line ends, and pieces into words. A phrase of two to
`MOST_WORDS` words is a candidate when it occurs `least` times or more. Cutting it in two compares its count
with what its parts would give by chance; the lowest-scoring cut counts. Phrases that never occur outside a
longer one are left out.

Counting. Every word starts a suffix, of which only the first `MOST_WORDS` words matter. Suffixes are dealt out
by their leading words, so that a task has a range of them in order, and a very common beginning spreads over
several tasks. Each task sorts pointers to its suffixes by a multikey three-way quicksort: rows are parted by one word
into less, equal and greater, and the equal part, which is a phrase's occurrences, goes on with the next word.
Parts with fewer occurrences than `least` are abandoned, but for those at the ends of a task's range, whose
counts are added to those of the neighbouring tasks.

Before that, suffixes are cut at pairs of words that are too rare to be in any candidate. Frequent pairs are known
by one bit for each of 2**`PLACE_BITS` places of their hashes. A bit shared by chance lets a rare pair
pass, which costs time but changes no count; so does a corpus with more frequent pairs than places.

Words are told apart by 64-bit hashes. Defined results: null texts have no words, null groups are `UNDETERMINED`,
and an empty table has no phrases. Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from svodka.llm.words import hash_words, locate_words, mix, slices, utf8_buffer
from svodka.session import cut_lineage

MOST_WORDS = 5
LEAST_COUNT = 100
TOP_PHRASES = 2000
UNDETERMINED = "und"
PLACE_BITS = 26
PAIR_BITS = 40
TASK_WORDS = 2_000_000

SEPARATORS = r"[.,;:!?\x0A-\x0D\x20\x09]+"
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(10, 14)]] = True
_WORDS = (~_BREAK).astype(np.uint8)
_WORDS[[9, 32]] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SUFFIX = [f"w{i}" for i in range(MOST_WORDS)]


def bits_of(codes: DataFrame) -> np.ndarray:
    """One bit for each place that a `code` falls on; at most 2**`PLACE_BITS` bits, however many codes there are."""
    place = codes.select(F.shiftright("code", PAIR_BITS - PLACE_BITS).alias("place"))
    found = place.groupBy(F.expr("int(shiftright(place, 6))").alias("part")) \
        .agg(F.expr("bit_or(shiftleft(1L, int(place & 63)))").alias("bits")).toArrow()
    bits = np.zeros(1 << (PLACE_BITS - 6), np.uint64)
    bits[found["part"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def has_bit(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    places = codes >> np.uint64(PAIR_BITS - PLACE_BITS)
    return (bits[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)


@F.arrow_udf(T.LongType())
def word_code(group: pa.Array, words: pa.Array) -> pa.Array:
    """A hash of a group's code and a word."""
    return pa.array(mix(hash_words(words, kinds=_WORDS)[0] + _unsigned(group)).view(np.int64))


def _unsigned(codes: pa.Array) -> np.ndarray:
    return codes.to_numpy(zero_copy_only=False).view(np.uint64)


def coded_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The codes of all words of some texts, and whether each word has a next one in its piece."""
    for batch in batches:
        row = 0
        for texts in slices(batch["text"]):
            data, offsets = utf8_buffer(texts)
            hashes, positions = locate_words(data, offsets, kinds=_WORDS)
            text = np.searchsorted(offsets, positions, "right") - 1
            piece = np.cumsum(_BREAK[data], dtype=np.int64)[positions]
            follows = np.zeros(len(hashes), bool)
            follows[:-1] = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
            yield mix(hashes + _unsigned(batch["group"].slice(row, len(texts)))[text]), follows
            row += len(texts)


def _pairs(codes: np.ndarray) -> np.ndarray:
    """A hash of each word and the next, of `PAIR_BITS` bits; that of the last word means nothing."""
    return mix(codes * _STEP + np.roll(codes, -1)) >> np.uint64(64 - PAIR_BITS)


def frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """The bits of all pairs that occur `least` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, follows in coded_words(batches):
            pairs, counts = np.unique(_pairs(codes)[follows], return_counts=True)
            yield pa.record_batch([pa.array(pairs.view(np.int64)), pa.array(counts)], ["code", "n"])

    pairs = texts.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    return bits_of(pairs.where(F.col("n") >= least))


def suffixes(texts: DataFrame, pairs: np.ndarray) -> DataFrame:
    """The beginnings of all suffixes that go on with frequent pairs, 0 after their end, and how often they occur.

    Equal ones are counted together for each few megabytes of text, so copied passages stay small, and similar ones
    lie together, so they compress well."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, follows in coded_words(batches):
            goes_on = follows & has_bit(pairs, _pairs(codes))
            starts = np.flatnonzero(goes_on)
            inside, columns = np.ones(len(starts), bool), [codes[starts]]
            for k in range(1, MOST_WORDS):
                inside = inside & goes_on[np.minimum(starts + k - 1, len(codes) - 1)]
                columns.append(np.where(inside, codes[np.minimum(starts + k, len(codes) - 1)], np.uint64(0)))
            key = np.zeros(len(starts), np.uint64)
            for column in columns:
                key = mix(key * _STEP + column)
            _, firsts, counts = np.unique(key, return_index=True, return_counts=True)
            order = np.lexsort([column[firsts] for column in reversed(columns)])
            firsts, counts = firsts[order], counts[order]
            yield pa.record_batch([*(pa.array(column[firsts].view(np.int64)) for column in columns), pa.array(counts)], [*_SUFFIX, "n"])

    return texts.mapInArrow(emit, ", ".join(f"{name} long" for name in [*_SUFFIX, "n"]))


def count_prefixes(words: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, int]]:
    """The beginnings of two words or more of the suffixes in `words`, one a column, that occur `least` times or more.

    Beginnings that the smallest or greatest suffix has are always given, as other tasks may have more of them."""
    todo = [(np.arange(words.shape[1]), 0, True, True)] if words.shape[1] else []
    while todo:
        rows, depth, has_first, has_last = todo.pop()
        keys = words[depth][rows]
        pivot = np.sort(keys[[0, len(keys) // 2, -1]])[1]
        less, equal, more = rows[keys < pivot], rows[keys == pivot], rows[keys > pivot]
        if len(less) and (has_first or counts[less].sum() >= least):
            todo.append((less, depth, has_first, False))
        if len(more) and (has_last or counts[more].sum() >= least):
            todo.append((more, depth, False, has_last))
        ends = has_first and not len(less), has_last and not len(more)
        total = int(counts[equal].sum())
        if pivot and (total >= least or any(ends)):
            if depth:
                yield words[:depth + 1, equal[0]], total
            if depth + 1 < len(words):
                todo.append((equal, depth + 1, *ends))


def frequent_phrases(found: DataFrame, least: int, tasks: int) -> DataFrame:
    """`words` (their codes) and `n` of all phrases of two words or more among suffixes, which are dealt out to `tasks`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches([*batches, _no_suffixes()])
        columns = np.vstack([rows[name].to_numpy() for name in _SUFFIX])
        phrases = list(count_prefixes(columns, rows["n"].to_numpy(), least))
        yield pa.record_batch([pa.array([words for words, _ in phrases], pa.list_(pa.int64())), pa.array([n for _, n in phrases], pa.int64())], ["words", "n"])

    return found.repartitionByRange(tasks, *_SUFFIX).mapInArrow(count, "words array<long>, n long") \
        .groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _no_suffixes() -> pa.RecordBatch:
    return pa.record_batch([pa.array([], pa.int64())] * (MOST_WORDS + 1), [*_SUFFIX, "n"])


def _part(start: Column | int, length: Column) -> Column:
    return F.slice("words", start, length)


def score_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """`words`, `a`, `l`, `r`, `n` and `score` of the phrases that occur outside longer ones too.

    `phrases` has `words`, `n` of all frequent phrases and single words, and `totals` the `n` of each first word's group."""
    size = F.size("words")
    longer = phrases.where(size > 2).select(F.explode(F.array(_part(1, size - 1), _part(2, size - 1))).alias("words"), "n").distinct()
    kept = phrases.where(size > 1).join(longer, ["words", "n"], "left_anti")
    cuts = kept.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("words", "a", "cut", _part(1, F.col("cut")).alias("left"), _part(F.col("cut") + 1, size - F.col("cut")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select(F.col("words").alias(side), F.col("n").alias(name)), side)
    cuts = cuts.join(totals, F.col("words")[0] == totals["first"])
    # decimals, as the products can pass 64 bits
    score = F.expr("(1000 * cast(a as decimal(19)) * cast(n as decimal(19))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    best = F.min(F.struct(score.alias("score"), "cut", "l", "r", "n")).alias("best")
    return cuts.groupBy("words", "a").agg(best).select("words", "a", "best.l", "best.r", "best.n", "best.score")


def mine(docs: DataFrame, text_column: str = "text", group_column: str = "lang", least: int = LEAST_COUNT,
         top: int = TOP_PHRASES) -> DataFrame:
    """The `top` phrases of each group by score: `group`, `rank`, `phrase`, its count `a`, the counts `l` and `r` of the
    parts of its lowest-scoring cut, the group's number of words `n`, and `score`: 1000 * a * n / (l * r), rounded down."""
    group = F.coalesce(F.col(group_column).cast("string"), F.lit(UNDETERMINED))
    docs = docs.select(group.alias("name"), F.xxhash64(group).alias("group"), F.col(text_column).alias("text"))
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select("name", "group", F.explode(F.split(lower, SEPARATORS)).alias("word")).where("word != ''")
    counts = cut_lineage(words.groupBy("name", "group", "word").agg(F.count("*").alias("n")))
    frequent = cut_lineage(counts.where(F.col("n") >= least).select("name", "word", "n", word_code("group", "word").alias("code")))

    texts = docs.select("group", "text")
    tasks = (counts.agg(F.sum("n")).first()[0] or 0) // TASK_WORDS + 1
    singles = frequent.select(F.array("code").alias("words"), "n")
    phrases = cut_lineage(frequent_phrases(suffixes(texts, frequent_pairs(texts, least)), least, tasks).unionByName(singles))

    totals = counts.groupBy("name").agg(F.sum("n").alias("n"))
    scored = score_phrases(phrases, frequent.select("name", F.col("code").alias("first")).join(totals, "name").select("first", "n"))
    spelled = (scored.select("*", F.posexplode("words").alias("place", "code")).join(frequent.select("name", "word", "code"), "code")
               .groupBy("words", "a", "l", "r", "n", "score", "name").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("spelled")))
    named = spelled.select("name", F.array_join("spelled.word", " ").alias("phrase"), "a", "l", "r", "n", "score")
    best = Window.partitionBy("name").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return named.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top) \
        .select(F.col("name").alias("group"), "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_report(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language."""
    return mine(spark.read.parquet(f"{root}/documents.parquet")).withColumnRenamed("group", "lang")

"""Groups words that differ by one letter, and leads each rare spelling to the common one.

Two words are near if one inserted, deleted or replaced letter turns one into the other. A word's form is
its most frequent near word, if that is `RATIO` times as frequent or more; following forms ends at the root.

Near words share their first `KEY_LETTERS` letters or their last ones, as one change can't touch both ends of a
word of `LEAST_LETTERS` letters. So each word is compared only within the groups of its two ends. A group is
compared through a bit-sliced position index: for every position and letter one bitset over the group's words, so one
operation tests 64 words. Two sets are carried along the letters of an asking word: the words that agree so far, and those
that agree but for one change; a letter that only the longer word has shifts the positions after it by one.
Groups of more than `BLOCK` words are cut into blocks, and each two blocks meet in a task.

Only words of `LEAST_LETTERS` letters and `LEAST_COUNT` occurrences or more take part. Defined results: nulls are no words;
an empty table has no variants. Equal frequencies are decided by the order of code points.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from svodka.session import cut_lineage

LETTERS = "[A-Za-zÀ-ÿ]+"
KEY_LETTERS = 3
LEAST_LETTERS = 2 * KEY_LETTERS
LEAST_COUNT = 5
RATIO = 5
GROUP_WORDS = 8192
BLOCK = 16_384
CHUNK_WORDS = 1 << 16


def words_of(text: Column | str) -> Column:
    """All runs of letters of a text, with A-Z in lower case."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))


class PositionIndex:
    """Bitsets of the words, all of one length, that have a letter at a position; `words` has a row of code points for each."""

    def __init__(self, words: np.ndarray):
        n, self.letters = words.shape
        self.keys, rows = np.unique(self._key(words, 0), return_inverse=True)
        packed = np.zeros((len(self.keys) + 1, (n + 63) // 64 * 8), np.uint8)  # the last row is of letters that no word has
        word = np.repeat(np.arange(n), self.letters)
        np.bitwise_or.at(packed, (rows.ravel(), word >> 3), (1 << (word & 7)).astype(np.uint8))
        self.bits = packed.view(np.uint64)
        self.all = np.packbits(np.arange(packed.shape[1] * 8) < n, bitorder="little").view(np.uint64)

    @staticmethod
    def _key(words: np.ndarray, shift: int) -> np.ndarray:
        return (np.arange(words.shape[1], dtype=np.int64) + shift) << 32 | words

    def _rows(self, words: np.ndarray, shift: int = 0) -> np.ndarray:
        keys = self._key(words, shift)
        rows = np.searchsorted(self.keys, keys)
        return np.where(self.keys[np.minimum(rows, len(self.keys) - 1)] == keys, rows, len(self.keys))

    def near(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of `words` are near which indexed words; `words` are as long as those or one letter shorter."""
        asking, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        step = max(1, CHUNK_WORDS // self.bits.shape[1])
        for start in range(0, len(words), step):
            bits = self._near_sets(words[start:start + step])
            filled = np.flatnonzero(bits.view(np.uint8))
            row, bit = np.nonzero(np.unpackbits(bits.view(np.uint8).ravel()[filled, None], axis=1, bitorder="little"))
            asked, place = np.divmod(filled[row], bits.shape[1] * 8)
            asking.append(asked + start)
            found.append(place * 8 + bit)
        return np.concatenate(asking), np.concatenate(found)

    def _near_sets(self, words: np.ndarray) -> np.ndarray:
        here = self._rows(words)
        agree = np.repeat(self.all[None], len(words), axis=0)
        but_one = np.zeros_like(agree)
        if words.shape[1] == self.letters:
            for position in range(self.letters):
                same = self.bits[here[:, position]]
                but_one = but_one & same | agree & ~same
                agree &= same
            return but_one
        after = self._rows(words, 1)
        for position in range(words.shape[1]):
            but_one = (but_one | agree) & self.bits[after[:, position]]
            agree &= self.bits[here[:, position]]
        return but_one | agree


def _code_points(words: list[str], letters: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), letters).astype(np.int64)


def _compare(rows: pa.Table) -> pa.Table:
    """The near words of one cell: those of block `j` ask for those of block `i` that have all `letters`."""
    letters, i, j = (rows[name][0].as_py() for name in ("letters", "i", "j"))
    words = rows["word"].to_pylist()
    lengths, blocks = np.array(list(map(len, words))), rows["block"].to_numpy()
    indexed = [words[k] for k in np.flatnonzero((lengths == letters) & (blocks == i))]
    pairs = []
    if indexed:
        index = PositionIndex(_code_points(indexed, letters))
        for length in (letters - 1, letters):
            asking = [words[k] for k in np.flatnonzero((lengths == length) & (blocks == j))]
            if asking:
                pairs += [(asking[a], indexed[b]) for a, b in zip(*index.near(_code_points(asking, length)), strict=True)]
    return pa.table({"word": pa.array([a for a, _ in pairs], pa.string()), "near": pa.array([b for _, b in pairs], pa.string())})


def near_words(words: DataFrame) -> DataFrame:
    """All pairs `word`, `near` of near words among the distinct words in column `word`, in both directions."""
    parts = words.count() // GROUP_WORDS + 1
    ends = F.array(F.struct(F.lit(0).alias("side"), F.substring("word", 1, KEY_LETTERS).alias("end")),
                   F.struct(F.lit(1).alias("side"), F.substring("word", -KEY_LETTERS, KEY_LETTERS).alias("end")))
    asking = (words.select("word", F.explode(ends).alias("key"))
              .select("word", F.pmod(F.xxhash64("key"), F.lit(parts)).alias("part"),
                      F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("letters")).distinct())
    blocks = asking.groupBy("part", "letters").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = asking.join(blocks, ["part", "letters"]).withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    as_asking = F.transform(every, lambda i: F.struct(i.alias("i"), F.col("block").alias("j")))
    as_indexed = F.transform(every, lambda j: F.struct(F.col("block").alias("i"), j.alias("j")))
    cells = F.when(F.length("word") == F.col("letters"), F.array_union(as_asking, as_indexed)).otherwise(as_asking)
    pairs = (placed.select("word", "part", "letters", "block", F.explode(cells).alias("cell")).select("*", "cell.i", "cell.j").drop("cell")
             .groupBy("part", "letters", "i", "j").applyInArrow(_compare, "word string, near string"))
    both = F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*").distinct()


def follow(forms: DataFrame) -> DataFrame:
    """`word` and `root` of rows `word`, `form`: the last word that following forms leads to. Forms must not go in a circle."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    moved = True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = cut_lineage(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        moved = bool(roots.where("moved").take(1))
        roots = roots.drop("moved")
    return roots


def variants(words: DataFrame, least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """Every word with its `form` and `root`, its count `n`, its number of near words `n_near` and the form's count `form_n`.

    `words` has one row for each occurrence of a `word`."""
    counts = cut_lineage(words.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
                         .where(F.col("n") >= least_count))
    others = near_words(counts.select("word")).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = others.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    leads = -F.col("best.rank") >= ratio * F.col("n")
    found = cut_lineage(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.near")).alias("form"),
        F.when(leads, -F.col("best.rank")).alias("form_n")))
    roots = follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""MinHash fingerprints of documents and near-duplicate links found with them.

A text's set holds its shingles of five words; a text with fewer words has one shingle, and all
texts without words have the same fingerprint. Each of `PERMUTATIONS` universal hash functions
a * x + b keeps its smallest value over the set. Two texts agree in a value with a probability equal
to the Jaccard similarity of their sets.

A fingerprint shows one byte of each value, as hexadecimal digits. Unlike bytes agree by chance one
time in 256, which `likeness` takes into account. Null texts are treated as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from svodka.llm.jaccard_join import BATCH_ROWS, BLOCK as GROUP_BLOCK, block_pairs, common_counts, grouped_sets, keyed_set
from svodka.llm.words import hash_shingles, hash_words, mix, slices
from svodka.session import arrow_batches, cut_lineage

PERMUTATIONS = 128
BAND_ROWS = 4
SIMILARITY = 0.8
BLOCK = 1 << 14

_RANDOM = np.random.default_rng(20240514)
_A = _RANDOM.integers(0, 2**31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_B = _RANDOM.integers(0, 2**32, PERMUTATIONS, dtype=np.uint32)


def signatures(texts: pa.Array) -> np.ndarray:
    """The smallest value of each hash function for each text: an array of texts by functions."""
    return np.concatenate([np.zeros((0, PERMUTATIONS), np.uint32), *map(_smallest, slices(texts))])


def _smallest(texts: pa.Array) -> np.ndarray:
    shingles, bounds = hash_shingles(*hash_words(texts))
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    smallest = np.full((PERMUTATIONS, len(texts)), np.uint32(0xFFFFFFFF))
    filled = np.flatnonzero(np.diff(bounds))
    starts = bounds[filled]
    for begin in range(0, len(values), BLOCK):
        part = values[begin:begin + BLOCK]
        first = np.searchsorted(starts, begin, "right") - 1
        last = np.searchsorted(starts, begin + len(part), "left")
        cuts, rows = np.maximum(starts[first:last] - begin, 0), filled[first:last]
        hashed = np.empty_like(part)
        for k in range(PERMUTATIONS):
            np.multiply(part, _A[k], out=hashed)
            np.add(hashed, _B[k], out=hashed)
            smallest[k, rows] = np.minimum(smallest[k, rows], np.minimum.reduceat(hashed, cuts))
    return smallest.T


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of a text column, two hexadecimal digits for each hash function."""
    shown = ((signatures(texts) * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
    return pa.array((row.tobytes().hex() for row in shown), pa.string())


@F.arrow_udf(T.DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """The similarity of the texts behind two fingerprints, estimated from 0 to 1; null if one is null."""
    def estimate(a: str | None, b: str | None) -> float | None:
        if a is None or b is None:
            return None
        same = np.mean(np.frombuffer(bytes.fromhex(a), np.uint8) == np.frombuffer(bytes.fromhex(b), np.uint8))
        return max(0.0, (float(same) - 1 / 256) / (1 - 1 / 256))

    return pa.array(map(estimate, left.to_pylist(), right.to_pylist()), pa.float64())


@F.arrow_udf(T.ArrayType(T.LongType()))
def _bands(texts: pa.Array) -> pa.Array:
    rows = signatures(texts).astype(np.uint64)
    keys = np.zeros((len(rows), PERMUTATIONS // BAND_ROWS), np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys + rows[:, k::BAND_ROWS] + np.uint64(k + 1))
    return pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))


def spanning_links(keys: np.ndarray, sets: list[np.ndarray], similarity: float) -> tuple[list[int], list[int], list[float]]:
    """Links of `similarity` or more that join all sets which any such links join, one less than these sets."""
    sizes, common = common_counts(sets)
    jaccard = common / (sizes[:, None] + sizes - common)
    reached, links = np.zeros(len(sets), bool), []
    for root in range(len(sets)):
        waiting = [] if reached[root] else [root]
        reached[root] = True
        while waiting:
            i = waiting.pop()
            new = np.flatnonzero((jaccard[i] >= similarity) & ~reached)
            reached[new] = True
            waiting += new.tolist()
            links += [(int(keys[i]), int(keys[j]), float(jaccard[i, j])) for j in new]
    return tuple(map(list, zip(*links, strict=True))) if links else ([], [], [])


def near_duplicate_links(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         similarity: float = SIMILARITY) -> DataFrame:
    """Links between near duplicates: `id`, the smaller `near_id` and their `jaccard` of `similarity` or more.

    Texts with equal sets link to the smallest id among them. Different texts that agree in a whole band of
    values meet in a bucket, where each two are compared; large buckets are cut into blocks, and each two
    blocks meet in one task. Of the links found there, only as many are kept as join the same texts, so
    the links make up the groups of near duplicates without all pairs of a group. Like any use of bands this
    finds nearly all, not all, groups. Texts without words and rows without an id have no links. An empty
    table gives no links.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sets in grouped_sets(batches):
            a, b, jaccard = spanning_links(keys, sets, similarity)
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(jaccard, pa.float64())], ["a", "b", "jaccard"])

    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    with arrow_batches(docs.sparkSession, BATCH_ROWS):
        sets = cut_lineage(docs.select("id", keyed_set("text").alias("set"), _bands("text").alias("bands"))
                           .select("id", "set.key", "bands", "set.shingles")).where("key is not null")
    first = sets.groupBy("key").agg(F.min("id").alias("first"))
    equal = sets.join(first, "key").where("id != first").select("id", F.col("first").alias("near_id"), F.lit(1.0).alias("jaccard"))

    different = sets.dropDuplicates(["key"])
    members = different.select("key", F.posexplode("bands").alias("band", "value"))
    # near copies agree in many bands; buckets with the same members are compared once
    buckets = (members.groupBy("band", "value").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("group")).where("n > 1")
               .groupBy("n", "group").agg(F.min(F.struct("band", "value")).alias("bucket"))
               .select("group", F.ceil(F.col("n") / GROUP_BLOCK).cast("int").alias("blocks"), "bucket.*"))
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    placed = members.join(buckets, ["band", "value"]).select("key", "group", F.explode(block_pairs(block, F.col("blocks"))).alias("at"))
    near = (placed.join(different.select("key", "shingles"), "key").select("group", "at.i", "at.j", "key", "shingles")
            .repartition("group", "i", "j").sortWithinPartitions("group", "i", "j")
            .mapInArrow(compare, "a long, b long, jaccard double").distinct())
    ids = [first.select(F.col("key").alias(x), F.col("first").alias(f"id_{x}")) for x in "ab"]
    linked = near.join(ids[0], "a").join(ids[1], "b").where("id_a != id_b")
    return equal.union(linked.select(F.greatest("id_a", "id_b"), F.least("id_a", "id_b"), "jaccard")).distinct()

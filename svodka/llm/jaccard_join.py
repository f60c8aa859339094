"""An exact similarity join of documents on word shingles, with PartEnum signatures.

A text's set holds its distinct shingles of five words. Two texts link when the Jaccard similarity of
their sets is `SIMILARITY` or more; documents joined by chains of links form a component.

Signatures. Linked sets of sizes a and b differ in at most (a + b) * (1 - s) / (1 + s) shingles.
Sets are banded by size, each band covering a doubling; a set near the lower end of its band also joins
the band below, where smaller partners may be. A band cuts the shingle domain into more partitions
than linked sets can differ in, so some partitions hold the same shingles in both. A signature is the
hash of what a set has in one partition. Of its signatures a set sends only the first ones in an order
known to all, fullest partitions first: enough of them that linked sets share more than `slack(band)`.
Sets of fewer than `LEAST_SHINGLES` send none, as they can link to equal sets only.

Candidates. Signatures that few sets share give candidate pairs; a pair is kept when it shares more
than half the slack. Signatures shared by more than `CROWD` sets give no pairs. They matter only to
sets that have many of them, such as the members of large groups of near copies, which they join into
one candidate group. A set with few, such as one with a common passage, can do without them.

Verification. Each candidate group is compared exactly, by products of its incidence matrix. Groups of
more than `BLOCK` sets are cut into blocks, and each two blocks meet in one task. Work on a group thus
grows with the square of its distinct texts, but is spread over tasks, and only links that join
something new leave a task. Equal sets are one throughout.

Sets are told apart by 64-bit hashes. Defined results: texts that are null or without words have an
empty set and form components of their own; rows without an id have no component; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from svodka.llm.words import hash_shingles, hash_words, mix, slices
from svodka.operators.graph import connected_components
from svodka.session import arrow_batches, checked_broadcast, cut_lineage

PERCENT = 80
SIMILARITY = PERCENT / 100
LEAST_SHINGLES = 4
CROWD = 16
BLOCK = 1000
BUCKET_DOCUMENTS = 2000
BUFFERED = 500_000
SLICE_BYTES = 1 << 21
BATCH_ROWS = 1000

_DIFFERENCE = (1 - SIMILARITY) / (1 + SIMILARITY)
_HASH_BITS = 52


def slack(band: int) -> int:
    """How many signatures linked sets of a band share at least, less one."""
    return int(0.06 * 2**band) + 2


def partitions(band: int) -> int:
    widest = 2 * 2**band
    return int(_DIFFERENCE * (widest + widest / SIMILARITY)) + slack(band) + 2 + int(0.1 * 2**band)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for part in slices(texts):
        shingles, bounds = hash_shingles(*hash_words(part))
        for a, b in zip(bounds, bounds[1:], strict=False):
            yield np.unique(shingles[a:b])


def set_key(shingles: np.ndarray) -> int:
    """A hash of a set; equal sets have equal keys."""
    return int(mix(np.array([np.sum(mix(shingles), dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def signatures(shingles: np.ndarray) -> np.ndarray:
    """The signatures that a set sends: 5 bits for how empty the partition is, 6 for the band, 52 of hash."""
    size, sent = len(shingles), []
    band = size.bit_length() - 1
    for b in (band, band - 1) if band and SIMILARITY * size < 2**band else (band,):
        n = partitions(b)
        # sorted hashes are also sorted by partition
        places = (((shingles >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
        content, filled = np.zeros(n, np.uint64), np.zeros(n, np.int64)
        content[places[starts]] = np.add.reduceat(mix(shingles), starts)
        filled[places[starts]] = np.diff(np.append(starts, size))
        hashed = mix(content + np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _HASH_BITS)
        order = (31 - np.minimum(filled, 31)).astype(np.uint64) << np.uint64(58) | np.uint64(b << _HASH_BITS)
        most_different = int(_DIFFERENCE * (size + size / SIMILARITY) + 1e-9)
        sent.append(np.sort(order | hashed)[:most_different + 1 + slack(b)])
    return np.concatenate(sent)


def _spread(buckets: int):
    """Sends signatures and their sets' keys to buckets: one row for each slice of a batch and bucket."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (part for batch in batches for part in slices(batch.column(0), SLICE_BYTES)):
            of_sets = {set_key(s): signatures(s) for s in shingle_sets(texts) if len(s) >= LEAST_SHINGLES}
            if not of_sets:
                continue
            owners = np.repeat(np.array(list(of_sets), np.int64), [len(s) for s in of_sets.values()])
            sent = np.concatenate(list(of_sets.values()))
            bucket = (sent & np.uint64(2**_HASH_BITS - 1)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets), "right")
            rows = [(b, order[a:z]) for b, (a, z) in enumerate(zip([0, *ends], ends, strict=False)) if z > a]
            yield pa.record_batch([pa.array([b for b, _ in rows], pa.int32()), pa.array([sent[i].tobytes() for _, i in rows], pa.binary()),
                                   pa.array([owners[i].tobytes() for _, i in rows], pa.binary())], ["bucket", "signatures", "owners"])
    return spread


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets that share a signature: pairs (a, b), or (signature, a) where it is shared by a crowd.

    Rows come sorted by bucket. Members of a crowd are passed on as they come, so a bucket needs
    memory for its different signatures only."""
    def rows(found: np.ndarray, a: np.ndarray, b: np.ndarray | None = None) -> pa.RecordBatch:
        bands = (found >> np.uint64(_HASH_BITS) & np.uint64(63)).astype(np.int32)
        empty = pa.nulls(len(a), pa.int64())
        return pa.record_batch([pa.array(bands), empty if b is not None else pa.array(found.view(np.int64)), pa.array(a),
                                pa.array(b) if b is not None else empty], ["band", "signature", "a", "b"])

    def settled(parts: list, crowds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.RecordBatch]:
        found, owners = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((owners, found))
        found, owners = found[order], owners[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (owners[1:] != owners[:-1])
        found, owners = found[new], owners[new]
        crowds = np.union1d(crowds, found[:-CROWD][found[:-CROWD] == found[CROWD:]])
        crowded = np.isin(found, crowds)
        return found[~crowded], owners[~crowded], crowds, rows(found[crowded], owners[crowded])

    def pairs(found: np.ndarray, owners: np.ndarray) -> Iterator[pa.RecordBatch]:
        for step in range(1, CROWD):
            same = np.flatnonzero(found[step:] == found[:-step])
            if not len(same):
                return
            yield rows(found[same], owners[same], owners[same + step])

    now, parts, crowds = None, [], np.zeros(0, np.uint64)
    for batch in batches:
        for bucket, found, owners in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if bucket != now and parts:
                *rest, crowds, crowd = settled(parts, crowds)
                yield crowd
                yield from pairs(*rest)
                parts, crowds = [], crowds[:0]
            now = bucket
            parts.append((np.frombuffer(found, np.uint64), np.frombuffer(owners, np.int64)))
            if sum(len(p[0]) for p in parts) > BUFFERED:
                *rest, crowds, crowd = settled(parts, crowds)
                yield crowd
                parts = [tuple(rest)]
    if parts:
        *rest, _, crowd = settled(parts, crowds)
        yield crowd
        yield from pairs(*rest)


def candidate_groups(docs: DataFrame) -> DataFrame:
    """`node` (a set's key) and `label` (its group), for sets that may link to another. `docs` has `text`."""
    buckets = docs.count() // BUCKET_DOCUMENTS + 1
    met = cut_lineage(docs.select("text").mapInArrow(_spread(buckets), "bucket int, signatures binary, owners binary")
                      .repartition("bucket").sortWithinPartitions("bucket")
                      .mapInArrow(_meet, "band int, signature long, a long, b long"))
    most = F.floor(0.06 * F.pow(F.lit(2.0), "band")) + 2
    half = F.floor(most / 2)
    pairs = met.where("signature is null").groupBy("band", "a", "b").count().where(F.col("count") >= most + 1 - half).select("a", "b")
    crowds = met.where("signature is not null").groupBy("band", "a").agg(F.array_sort(F.collect_set("signature")).alias("all"))
    crowds = crowds.select(F.col("a").alias("node"), F.explode(F.slice("all", F.lit(1), F.greatest(F.size("all") - half, F.lit(0)).cast("int"))).alias("token"))
    joined = pairs.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("token"))
    return connected_components(joined.union(crowds))


def common_counts(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The sizes of sets, and how many shingles each two of them share."""
    sizes = np.array([len(s) for s in sets])
    values, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    shared = np.flatnonzero(counts > 1)
    column_of = np.full(len(values), -1)
    column_of[shared] = np.arange(len(shared))
    columns = column_of[columns]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, len(shared), 4096):
        inside = (columns >= start) & (columns < start + 4096)
        part = np.zeros((len(sets), min(4096, len(shared) - start)), np.float32)
        part[rows[inside], columns[inside] - start] = 1
        common += part @ part.T
    return sizes, common


def links_within(ids: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each linked set's id with the smallest id of its component."""
    sizes, common = common_counts(sets)
    linked = 100 * common >= PERCENT * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    label, before = ids.copy(), None
    while before is None or (label != before).any():
        before = label
        label = np.where(linked, label, np.iinfo(np.int64).max).min(1)
    other = label != ids
    return ids[other], label[other]


def grouped_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """The ids and sets of each (group, i, j); rows come sorted by these."""
    now, ids, sets = None, [], []
    for batch in batches:
        for *key, doc, shingles in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != now and ids:
                yield np.array(ids, np.int64), sets
                ids, sets = [], []
            now = key
            ids.append(doc)
            sets.append(np.frombuffer(shingles, np.uint64))
    if ids:
        yield np.array(ids, np.int64), sets


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each (group, i, j)."""
    for ids, sets in grouped_sets(batches):
        a, b = links_within(ids, sets)
        yield pa.record_batch([pa.array(a), pa.array(b)], ["id", "near"])


@F.arrow_udf(T.StructType([T.StructField("n", T.LongType()), T.StructField("key", T.LongType())]))
def size_and_key(texts: pa.Array) -> pa.Array:
    sizes, keys = zip(*((len(s), set_key(s) if len(s) else None) for s in shingle_sets(texts)), strict=True) if len(texts) else ((), ())
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())], ["n", "key"])


@F.arrow_udf(T.StructType([T.StructField("key", T.LongType()), T.StructField("shingles", T.BinaryType())]))
def keyed_set(texts: pa.Array) -> pa.Array:
    keys, shingles = zip(*((set_key(s) if len(s) else None, s.tobytes()) for s in shingle_sets(texts)), strict=True) if len(texts) else ((), ())
    return pa.StructArray.from_arrays([pa.array(keys, pa.int64()), pa.array(shingles, pa.binary())], ["key", "shingles"])


# A join on the key would otherwise first filter texts by it, and so hash each text twice, in two Python workers at once.
keyed_set = keyed_set.asNondeterministic()


def block_pairs(block: Column, blocks: Column) -> Column:
    """Every two blocks that a set of `block` takes part in; one block alone meets itself."""
    others = F.filter(F.sequence(F.lit(0), blocks - 1), lambda other: (other != block) | (blocks == 1))
    return F.transform(others, lambda other: F.struct(F.least(block, other).alias("i"), F.greatest(block, other).alias("j")))


def components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of `docs`: `id`, `n_shingles` and `component`, the smallest id in reach of its links."""
    with arrow_batches(docs.sparkSession, BATCH_ROWS):
        return _components(docs, id_column, text_column)


def _components(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sized = cut_lineage(docs.select("id", size_and_key("text").alias("set")).select("id", F.col("set.n").alias("n_shingles"), "set.key"))
    classes = sized.where("key is not null and id is not null").groupBy("key").agg(F.min("id").alias("first"))
    groups = candidate_groups(docs)
    blocks = groups.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    needed = cut_lineage(groups.join(blocks, "label").join(classes, groups["node"] == classes["key"])
                         .select("first", "key", F.col("label").alias("group"), F.explode(block_pairs(
                             F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"), F.col("blocks"))).alias("at")))
    texts = docs.join(checked_broadcast(needed.select(F.col("first").alias("id")).distinct()), "id", "left_semi")
    sets = texts.select("id", keyed_set("text").alias("set")).select("id", "set.key", "set.shingles").dropDuplicates(["id", "key"])
    near = (needed.join(sets, (needed["first"] == sets["id"]) & (needed["key"] == sets["key"]))
            .select("group", "at.i", "at.j", "id", "shingles").repartition("group", "i", "j").sortWithinPartitions("group", "i", "j")
            .mapInArrow(_compare, "id long, near long"))
    found = connected_components(near.select(F.explode(F.array("id", "near")).alias("node"), F.col("near").alias("token")))
    known = classes.join(found, classes["first"] == found["node"], "left").select("key", F.coalesce("label", "first").alias("component"))
    return sized.join(known, "key", "left").select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"))


def one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents of `docs` with the smallest id of their component.

    Rows without an id stay, and so do all rows that have the smallest id."""
    found = components(docs, id_column, text_column).where("id != component").select(F.col("id").alias("_copy")).distinct()
    return docs.join(checked_broadcast(cut_lineage(found)), docs[id_column] == F.col("_copy"), "left_anti")


def component_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of shingles and its component of near duplicates."""
    found = components(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))

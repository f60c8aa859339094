"""Weighing record pairs without hand labels.

Each pair of records is compared attribute by attribute, which gives a pattern of levels such as "same tax number, other
phone, similar name". Expectation-maximisation over the counts of these patterns finds how often each level occurs among
records of one party and of two. The logarithm of their ratio, summed up over the attributes, is the pair's weight.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from svodka.functions.clean import compare_name
from svodka.plans.models import match_labels_of
from svodka.plans.parties import match_candidates_of, party_snapshot
from svodka.sources.tables import load

PAIR = ["source_a", "key_a", "source_b", "key_b"]
IDENTIFIERS = ("tax_no", "email", "phone", "city", "kind")
NAME_LEVELS = (0.6, 0.85, 1.0)
STEP_LIMIT = 1e-9
SMOOTHING = 0.5


def compared(pairs: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The pairs whose records are both in the snapshot, with a level for each attribute: 0 if one lacks it, 1 if they differ,
    more the more alike they are."""
    records = snapshot.select("source_id", "party_key", *IDENTIFIERS, compare_name("full_name").alias("name"))
    a, b = (records.select(*[F.col(c).alias(f"{c}_{side}") for c in records.columns])
            .withColumnsRenamed({f"source_id_{side}": f"source_{side}", f"party_key_{side}": f"key_{side}"}) for side in "ab")
    both = pairs.join(a, ["source_a", "key_a"]).join(b, ["source_b", "key_b"])

    def level(name: str) -> Column:
        return F.coalesce(F.when(F.col(f"{name}_a") == F.col(f"{name}_b"), 2).when(F.col(f"{name}_a") != F.col(f"{name}_b"), 1), F.lit(0))

    alike = 1 - F.levenshtein("name_a", "name_b") / F.greatest(F.length("name_a"), F.length("name_b"), F.lit(1))
    names = F.coalesce(sum((F.when(alike >= least, 1).otherwise(0) for least in NAME_LEVELS), F.lit(1)), F.lit(0))
    return both.select(*PAIR, *[level(name).alias(f"by_{name}") for name in IDENTIFIERS],
                       F.when(alike.isNull(), 0).otherwise(names).alias("by_name"))


def learn_weights(patterns: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight and the probability of a match for each pattern, a row of levels that `counts` pairs have.

    Attributes count as independent among matches and among others, and missing ones say nothing. The start takes agreement
    for a sign of a match, so the likelier class is that of matches whatever the order of rows."""
    levels = patterns.max(axis=0, initial=0) + 1
    known = [np.eye(n)[column][:, 1:] for n, column in zip(levels, patterns.T, strict=True)]
    match = 1 / (1 + np.exp(-2.0 * sum((column - (n - 1) / 2 - 0.5) / max(n - 2, 1) * (column > 0) for n, column in zip(levels, patterns.T, strict=True))))
    while True:
        share = (match @ counts + SMOOTHING) / (counts.sum() + 2 * SMOOTHING)
        weight = np.zeros(len(counts))
        for column in known:
            among = [(part * counts) @ column + SMOOTHING for part in (match, 1 - match)]
            weight += column @ np.log2((among[0] / among[0].sum()) / (among[1] / among[1].sum()))
        before, match = match, 1 / (1 + np.exp2(np.clip(-weight - np.log2(share / (1 - share)), -1000, 1000)))
        if np.abs(match - before).max(initial=0) < STEP_LIMIT:
            return weight, match


def weigh(pairs: DataFrame) -> DataFrame:
    """`pairs` of `compared` with the `weight` and `probability` of their patterns.

    Only the counts of patterns reach the driver, of which there are at most as many as combinations of levels."""
    names = [name for name in pairs.columns if name.startswith("by_")]
    found = sorted(tuple(row) for row in pairs.groupBy(*names).count().collect())
    if not found:
        return pairs.select(*PAIR, F.lit(0.0).alias("weight"), F.lit(0.0).alias("probability"))
    weights, matches = learn_weights(np.array([row[:-1] for row in found]), np.array([row[-1] for row in found], float))
    rows = [(*row[:-1], float(weight), float(match)) for row, weight, match in zip(found, weights, matches, strict=True)]
    schema = ", ".join([*(f"{name} int" for name in names), "weight double", "probability double"])
    return pairs.join(F.broadcast(pairs.sparkSession.createDataFrame(rows, schema)), names).select(*PAIR, "weight", "probability")


def unlabelled_party_matching(spark: SparkSession, root: str) -> DataFrame:
    """Weights of merge candidates and of hand-labelled pairs, learned without the labels, beside the label for comparison."""
    snapshot = party_snapshot(spark, root)
    labels = match_labels_of(load(spark, root, "match_labels")).select(*PAIR, F.col("same_party").alias("label"))
    labels = labels.where("source_a != source_b or key_a != key_b")
    pairs = match_candidates_of(snapshot).select(*PAIR).unionByName(labels.select(*PAIR)).distinct()
    return weigh(compared(pairs, snapshot)).join(labels, PAIR, "left")

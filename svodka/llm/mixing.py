"""Mixing the sources of a corpus to target weights by repeating or thinning their documents.

1. Words are summed by source, and a token budget is shared out by weight. No source may give more
   than `MOST_REPEATS` times its own words; what it can't give is shared out again by weight.
2. A source's repetition rate is its target over its words.
3. Each document is taken floor(rate) times, and once more with a probability equal to the rest.
   That draw is a hash of a seed and the document's id, so reruns agree. Of `SEEDS` seeds each
   source uses the one whose draws come nearest to its target, which matters for small sources.

Defined results: a null text has no words; a null source is a source of its own and comes last;
a source without words has target 0 and none of its documents is taken; rows with the same id share
one draw; an empty table gives an empty mix. Extra columns of any name pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from svodka.session import checked_broadcast, cut_lineage

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2.0
SEEDS = 16


def count_words(text: Column | str) -> Column:
    """The number of runs of characters that are not ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Per `source` of `sized` (`source`, `size`): `source_size`, `target` and `rate`.

    Sources take the weights in turn, in code point order. The windows below run over sources, not
    over documents. Where level * weight exceeds what a source can give, it gives all of that; the
    level is the one at which all sources together reach the total."""
    everywhere = Window.partitionBy()
    earlier = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1)
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .select("source", "source_size", weight.alias("weight"), (most_repeats * F.col("source_size")).alias("limit")))
    left_size = total_share * F.sum("source_size").over(everywhere) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    left_weight = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    sources = sources.withColumn("level", left_size / left_weight)
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level")))
    target = F.least("limit", F.coalesce(level.over(everywhere)["level"] * F.col("weight"), F.col("limit")))
    return sources.select("source", "source_size", target.alias("target")) \
        .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))


def _copies(seed: Column) -> Column:
    draw = F.shiftrightunsigned(F.xxhash64(seed, "id"), 11) / float(2**53)
    return (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")).cast("long")


def plan_mix(sized: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
             most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Add `source_size`, `target` and `copies` to `sized`, which has `id`, `source` and `size`."""
    targets = cut_lineage(source_targets(sized, weights, total_share, most_repeats).withColumnRenamed("source", "mixed"))
    same_source = F.col("source").eqNullSafe(F.col("mixed"))
    drawn = (sized.select("id", "source", "size").join(checked_broadcast(targets), same_source)
             .groupBy("mixed", "source_size", "target", "rate")
             .agg(*[F.sum(_copies(F.lit(seed)) * F.col("size")).alias(f"taken_{seed}") for seed in range(SEEDS)]))
    misses = [F.struct(F.abs(F.col(f"taken_{seed}") - F.col("target")).alias("miss"), F.lit(seed).alias("seed"))
              for seed in range(SEEDS)]
    best = cut_lineage(drawn.select("mixed", "source_size", "target", "rate",
                                    F.array_min(F.array(*misses))["seed"].alias("seed")))
    return (sized.join(checked_broadcast(best), same_source)
            .withColumn("copies", _copies(F.col("seed"))).drop("mixed", "rate", "seed"))


def mix(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """The rows of `docs`, each as often as the mix takes it, with the same columns."""
    sized = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                        count_words(text_column).alias("size"))
    taken = plan_mix(sized).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def mix_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from each document, beside its source's size and target."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sized = cut_lineage(docs.select(F.col("doc_id").alias("id"), "source", count_words("text").alias("size")))
    return plan_mix(sized).select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                                  (F.col("copies") * F.col("size")).alias("taken"))

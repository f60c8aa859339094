"""Suggestions for people to look at: similar party names and unusual payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from svodka.functions.clean import compare_name
from svodka.functions.times import utc_hour
from svodka.plans.ingest import parse_props
from svodka.plans.parties import party_snapshot, resolve
from svodka.plans.payments import current, with_amount_rub
from svodka.session import cut_lineage
from svodka.sources.tables import load

LEAST_SIMILARITY = 0.85


def _edits(length: Column) -> Column:
    """How many letters may differ in a pair whose longer name has this length."""
    return F.floor((1 - LEAST_SIMILARITY) * length + 1e-9).cast("int")


def _segment_start(length: Column, edits: Column, i: Column) -> Column:
    return F.floor(i * length / (edits + 1)).cast("int")


def _segment(name: Column, length: Column, edits: Column, i: Column, moved: Column) -> Column:
    """What `name` has, `moved` letters on, in place of segment `i` of a name of `length` letters."""
    start = _segment_start(length, edits, i)
    return F.struct(length.alias("length"), edits.alias("edits"), i.alias("i"),
                    F.substring(name, start + moved + 1, _segment_start(length, edits, i + 1) - start).alias("letters"))


def _own_segments(name: Column) -> Column:
    """A name cut into one more segment than the edits that a longer partner may allow."""
    length = F.length(name)
    allowed = F.sequence(_edits(length), _edits(F.floor(length / LEAST_SIMILARITY + 1e-9)))
    return F.flatten(F.transform(allowed, lambda edits: F.transform(
        F.sequence(F.lit(0), edits), lambda i: _segment(name, length, edits, i, F.lit(0)))))


def _partner_segments(name: Column) -> Column:
    """The segments of shorter partners that a name may hold, wherever the permitted edits can move them."""
    length, edits = F.length(name), _edits(F.length(name))

    def of_partner(shorter: Column) -> Column:
        more = length - shorter
        spare = F.floor((edits - more) / 2).cast("int")
        return F.flatten(F.transform(F.sequence(F.lit(0), edits), lambda i: F.transform(
            F.sequence(F.greatest(-spare, -_segment_start(shorter, edits, i)), more + spare),
            lambda moved: _segment(name, shorter, edits, i, moved))))

    return F.array_distinct(F.flatten(F.transform(F.sequence(length - edits, length), of_partner)))


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of different names that differ in a few letters, with the names' ``party`` columns and ``similarity``: one less
    the share of letters to change.

    Of one more segment than there are edits, one stays whole, so all similar names meet in an equal segment."""
    shorter = names.select(F.struct("name", "party").alias("shorter"), F.explode(_own_segments(F.col("name"))).alias("segment"))
    longer = names.select(F.struct("name", "party").alias("longer"), F.explode(_partner_segments(F.col("name"))).alias("segment"))
    return (shorter.join(longer, "segment").where(F.col("shorter.name") != F.col("longer.name"))
            .withColumn("similarity", 1 - F.levenshtein("shorter.name", "longer.name") / F.length("longer.name"))
            .where(F.col("similarity") >= LEAST_SIMILARITY)
            .select(F.least("shorter", "longer").alias("a"), F.greatest("shorter", "longer").alias("b"), "similarity").distinct())


def near_duplicate_party_names(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of records with equal or very similar names though no chain of tax numbers and e-mails links them.

    A name is compared once, however many records carry it. Two similar names give one pair of records of different
    parties. Of a name that several parties carry, the first party's record is paired with one of each other party, so a common
    name gives as many pairs as it has parties, not as many as there are pairs of them."""
    snapshot = cut_lineage(party_snapshot(spark, root).select("source_id", "party_key", "tax_no", "email", compare_name("full_name").alias("name")))
    parties = resolve(snapshot).select("source_id", "party_key", "party_id")
    holders = (snapshot.where("name != ''").join(parties, ["source_id", "party_key"]).groupBy("name", "party_id")
               .agg(F.min(F.struct("source_id", "party_key")).alias("record")).select("name", F.struct("party_id", "record").alias("holder")))
    holders = cut_lineage(holders)
    names = holders.groupBy("name").agg(F.struct(F.min("holder").alias("first"), F.max("holder").alias("last")).alias("party"))

    def differ(a: str, b: str) -> Column:
        return F.when(F.col(f"{a}.party_id") != F.col(f"{b}.party_id"), F.struct(F.col(f"{a}.record").alias("a"), F.col(f"{b}.record").alias("b")))

    similar = similar_names(names).select(
        F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"), "similarity",
        F.coalesce(*[differ(f"a.party.{x}", f"b.party.{y}") for x, y in (("first", "first"), ("first", "last"), ("last", "first"))]).alias("records"))
    equal = holders.join(names, "name").select(F.col("name").alias("name_a"), F.col("name").alias("name_b"), F.lit(1.0).alias("similarity"),
                                               differ("party.first", "holder").alias("records"))
    return similar.unionByName(equal).where("records is not null").select(
        "name_a", F.col("records.a.source_id").alias("source_a"), F.col("records.a.party_key").alias("key_a"),
        "name_b", F.col("records.b.source_id").alias("source_b"), F.col("records.b.party_key").alias("key_b"), "similarity")


def payment_anomaly_detector(spark: SparkSession, root: str) -> DataFrame:
    """Every current payment with how surprising it is, and in which respect most.

    Surprise is the negative logarithm of how often a value occurs among comparable payments: the size of
    the amount within the category, the hour and the device within the channel, and the terminal within the
    source. The four are added up in ``score``; nothing is learned from labels."""
    paid = current(load(spark, root, "payments"), columns=("source_id", "txn_time", "amount", "currency", "channel", "category", "props"))
    paid = parse_props(with_amount_rub(paid, load(spark, root, "fx_rates"))).select(
        "pay_id", "source_id", "category", "channel", "device", "terminal", utc_hour("txn_time").alias("hour"),
        F.floor(4 * F.log10(1 + F.abs("amount_rub"))).alias("size"))
    names = []
    for among, value in (("category", "size"), ("channel", "hour"), ("channel", "device"), ("source_id", "terminal")):
        counts = paid.groupBy(among, value).agg(F.count(F.lit(1)).alias("_n"))
        totals = counts.groupBy(among).agg(F.sum("_n").alias("_all"))
        share = counts.join(totals, among).select(F.col(among).alias("_among"), F.col(value).alias("_value"),
                                                  (-F.ln(F.col("_n") / F.col("_all"))).alias(f"by_{value}"))
        same = (F.col(among) == F.col("_among")) & F.col(value).eqNullSafe(F.col("_value"))
        paid = paid.join(share, same, "left").drop("_among", "_value").na.fill(0.0, [f"by_{value}"])
        names.append(f"by_{value}")
    most = F.greatest(*names)
    reason = F.coalesce(*[F.when(F.col(name) == most, F.lit(name.removeprefix("by_"))) for name in names])
    return paid.select("pay_id", sum((F.col(n) for n in names), F.lit(0.0)).alias("score"), reason.alias("reason"), *names)

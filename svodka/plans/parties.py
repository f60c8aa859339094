"""Party master data: cleaning, snapshots, change merging, histories,
cross-source matching and entity resolution.

Every source exports its own records of persons and organisations with its
own keys and formatting.  ``clean`` makes the values comparable, the
snapshot keeps the latest record per source key, the change feed of CRM, ERP
and bank sources is merged on top, and parties are resolved across sources
by chaining shared tax numbers and e-mail addresses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from svodka.functions.times import utc_month
from svodka.functions.clean import (bad_balance, clean_city, clean_email, clean_kind, clean_name,
                                    clean_phone, clean_tax_no, compare_name, norm_op, parse_balance,
                                    party_key)
from svodka.operators.changes import build_history, reconcile, upsert
from svodka.operators.dedup import latest_per_key
from svodka.operators.graph import connected_components
from svodka.plans.payments import current
from svodka.session import checked_broadcast, work_path
from svodka.sources.tables import load, write_table

SNAPSHOT_COLUMNS = ("kind", "full_name", "tax_no", "email", "phone", "city", "balance", "version",
                    "updated_at")
STATE_COLUMNS = ("source_id", "party_key", "kind", "tax_no", "full_name", "email", "phone", "city", "balance",
                 "version", "from_change")
CONTENT_COLUMNS = ("kind", "full_name", "tax_no", "email", "phone", "city", "balance")
CHANGE_OPS = ("I", "U", "D")


def clean_records(raw: DataFrame) -> DataFrame:
    """Typed, normalised master records, one per distinct raw line."""
    d = raw.dropDuplicates()
    return d.select(
        "batch_id", "source_id", party_key("ext_id").alias("party_key"),
        clean_kind("kind").alias("kind"), clean_name("full_name").alias("full_name"),
        clean_tax_no("tax_no").alias("tax_no"), clean_email("email").alias("email"),
        clean_phone("phone").alias("phone"), clean_city("city").alias("city"),
        parse_balance("balance_text").alias("balance"), bad_balance("balance_text").alias("bad_balance"),
        "version", "updated_at")


def clean_party_records(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned master records with a flag for unreadable balances."""
    return clean_records(load(spark, root, "party_records"))


def snapshot_of(cleaned: DataFrame) -> DataFrame:
    """Latest record per (source_id, party_key): greatest version, then
    latest updated_at, then greatest batch_id; plus the distinct versions.
    Lines that tie in all of these are ordered by their content, so the result
    never depends on the order of lines."""
    snap = latest_per_key(cleaned, ["source_id", "party_key"],
                          ["version", "updated_at", "batch_id", *CONTENT_COLUMNS],
                          keep=list(SNAPSHOT_COLUMNS),
                          extra=[F.count_distinct("version").alias("n_versions")])
    return snap.select("source_id", "party_key", *SNAPSHOT_COLUMNS, "n_versions")


def party_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The latest known record of each party key per source."""
    return snapshot_of(clean_records(load(spark, root, "party_records")))


def write_party_snapshot(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Write the snapshot as a table with one row per source and party key,
    partitioned by source; large sources are spread over several files."""
    out = out or work_path(spark, "party_snapshot")
    write_table(party_snapshot(spark, root).hint("rebalance", "source_id"), out, partition_by=["source_id"])
    return out


def published_party_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write the snapshot as a table and return it as written."""
    return spark.read.parquet(write_party_snapshot(spark, root)).select(
        "source_id", "party_key", *SNAPSHOT_COLUMNS, "n_versions")


def clean_changes(raw: DataFrame) -> DataFrame:
    """Change feed rows with normalised key, operation and after-image."""
    return raw.select(
        "change_id", "batch_id", "source_id", party_key("ext_id").alias("party_key"), "version",
        norm_op("op").alias("op"), "changed_at",
        clean_name("full_name").alias("full_name"), clean_email("email").alias("email"),
        clean_phone("phone").alias("phone"), clean_city("city").alias("city"),
        F.col("balance").cast("decimal(18,2)").alias("balance"))


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge cleaned changes into a snapshot.

    Per key the greatest version wins; at equal version a change beats the
    target and the greatest change_id beats other changes.  A winning delete
    removes the key; an insert or update for a key the target lacks adds it
    (kind and tax_no then stay null, since changes do not carry them).
    """
    tgt = snapshot.select("source_id", "party_key", "kind", "tax_no", "full_name", "email", "phone",
                          "city", "balance", "version",
                          F.lit(0).alias("_src"), F.lit(None).cast("bigint").alias("_cid"))
    ch = changes.where(F.col("op").isin(*CHANGE_OPS)).select(
        "source_id", "party_key", "full_name", "email", "phone", "city", "balance", "version",
        F.lit(1).alias("_src"), F.col("change_id").alias("_cid"), F.col("op"))
    merged = upsert(tgt, ch, ["source_id", "party_key"], ["version", "_src", "_cid"],
                    delete=F.col("op") == "D")
    attrs = snapshot.select("source_id", "party_key", F.col("kind").alias("_k"), F.col("tax_no").alias("_t"))
    out = merged.join(attrs, ["source_id", "party_key"], "left")
    return out.select("source_id", "party_key", F.col("_k").alias("kind"), F.col("_t").alias("tax_no"),
                      "full_name", "email", "phone", "city", "balance", "version",
                      (F.col("_src") == 1).alias("from_change"))


def apply_party_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each source key's current state after the change feed."""
    snap = party_snapshot(spark, root)
    return apply_changes(snap, clean_changes(load(spark, root, "party_changes")))


def write_party_state(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Write the merged state as a new table version (a new folder); the
    previous version stays readable until it is retired."""
    out = out or work_path(spark, "party_state")
    write_table(apply_party_changes(spark, root).hint("rebalance", "source_id"), out, partition_by=["source_id"])
    return out


def published_party_state(spark: SparkSession, root: str) -> DataFrame:
    """Write the merged state as a new table version and return it as written."""
    return spark.read.parquet(write_party_state(spark, root)).select(*STATE_COLUMNS)


def party_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of each key's city and phone over its versions."""
    rec = clean_records(load(spark, root, "party_records"))
    rec = latest_per_key(rec, ["source_id", "party_key", "version"],
                         ["updated_at", "batch_id", *CONTENT_COLUMNS], keep=["city", "phone", "updated_at"])
    rec = rec.select("source_id", "party_key", "version", "city", "phone",
                     F.col("updated_at").alias("ts"), F.lit(False).alias("is_d"), F.lit(0).alias("_src"))
    ch = clean_changes(load(spark, root, "party_changes")).where(F.col("op").isin(*CHANGE_OPS))
    ch = latest_per_key(ch, ["source_id", "party_key", "version"], [F.col("change_id")],
                        keep=["city", "phone", "changed_at", "op"])
    ch = ch.select("source_id", "party_key", "version", "city", "phone", F.col("changed_at").alias("ts"),
                   (F.col("op") == "D").alias("is_d"), F.lit(1).alias("_src"))
    ev = latest_per_key(rec.unionByName(ch), ["source_id", "party_key", "version"], [F.col("_src")],
                        keep=["city", "phone", "ts", "is_d"])
    hist = build_history(ev, ["source_id", "party_key"], "version", "ts", ["city", "phone"],
                         is_delete=F.col("is_d"))
    return hist.select("source_id", "party_key", "city", "phone", "valid_from", "valid_to", "first_version")


def reconcile_party_state(spark: SparkSession, root: str) -> DataFrame:
    """Exported snapshot against the state after changes, per key."""
    snap = party_snapshot(spark, root)
    after = apply_changes(snap, clean_changes(load(spark, root, "party_changes")))
    return reconcile(snap, after, ["source_id", "party_key"],
                     ["full_name", "email", "phone", "city", "balance"])


def change_feed_health(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts of inserts, updates, deletes and of stale, tied and
    orphan changes per source."""
    ch = load(spark, root, "party_changes").select(
        "change_id", "source_id", party_key("ext_id").alias("party_key"), "version",
        norm_op("op").alias("op"), "changed_at")
    rec = (load(spark, root, "party_records")
           .select("source_id", party_key("ext_id").alias("party_key"), "version")
           .groupBy("source_id", "party_key").agg(F.max("version").alias("rec_max")))
    by_key = Window.partitionBy("source_id", "party_key")
    before = by_key.orderBy("change_id").rowsBetween(Window.unboundedPreceding, -1)
    ch = (ch.withColumn("_prev", F.max("version").over(before))
            .withColumn("_tied", F.count(F.lit(1)).over(Window.partitionBy("source_id", "party_key", "version")) > 1))
    j = ch.join(rec, ["source_id", "party_key"], "left")
    prior = F.greatest("_prev", "rec_max")
    j = (j.withColumn("_stale", prior.isNotNull() & (F.col("version") <= prior))
          .withColumn("_orphan", F.col("rec_max").isNull())
          .withColumn("month", utc_month("changed_at")))
    def cnt(cond):
        return F.count(F.when(cond, 1))

    return j.groupBy("source_id", "month").agg(
        cnt(F.col("op") == "I").alias("inserts"), cnt(F.col("op") == "U").alias("updates"),
        cnt(F.col("op") == "D").alias("deletes"), cnt(F.col("_stale")).alias("stale"),
        cnt(F.col("_tied")).alias("tied"), cnt(F.col("_orphan")).alias("orphan"))


def silent_parties(spark: SparkSession, root: str) -> DataFrame:
    """Keys registered in a paying source with no payment line there."""
    recs = load(spark, root, "party_records").select(
        "source_id", party_key("ext_id").alias("party_key"), "version", "updated_at")
    latest = latest_per_key(recs, ["source_id", "party_key"], [F.col("version"), F.col("updated_at")],
                            keep=["version", "updated_at"])
    pay = load(spark, root, "payments").select("source_id", party_key("ext_party_id").alias("party_key"))
    paying = checked_broadcast(pay.select("source_id").distinct(), 100_000)
    payers = pay.where(F.col("party_key").isNotNull()).distinct()
    return (latest.join(paying, "source_id", "left_semi")
                  .join(payers, ["source_id", "party_key"], "left_anti")
                  .select("source_id", "party_key", "version", "updated_at"))


def source_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Shared and unique tax numbers for every pair of sources with records."""
    rec = load(spark, root, "party_records").select("source_id", clean_tax_no("tax_no").alias("tax_no"))
    sources = rec.select("source_id").distinct()
    taxes = rec.where(F.col("tax_no").isNotNull()).distinct()
    sizes = taxes.groupBy("source_id").agg(F.count(F.lit(1)).alias("n"))
    a = taxes.withColumnRenamed("source_id", "source_a")
    b = taxes.withColumnRenamed("source_id", "source_b")
    both = (a.join(b, "tax_no").where(F.col("source_a") < F.col("source_b"))
             .groupBy("source_a", "source_b").agg(F.count(F.lit(1)).alias("both")))
    # Pairs of sources: the set of sources is bounded by the source registry.
    ids = sources.agg(F.sort_array(F.collect_set("source_id")).alias("ids"))
    pairs = (ids.select(F.explode("ids").alias("source_a"), "ids")
                .select("source_a", F.explode("ids").alias("source_b"))
                .where(F.col("source_a") < F.col("source_b")))
    out = (pairs.join(both, ["source_a", "source_b"], "left")
                .join(sizes.select(F.col("source_id").alias("source_a"), F.col("n").alias("na")), "source_a", "left")
                .join(sizes.select(F.col("source_id").alias("source_b"), F.col("n").alias("nb")), "source_b", "left"))
    bo = F.coalesce("both", F.lit(0))
    na, nb = F.coalesce("na", F.lit(0)), F.coalesce("nb", F.lit(0))
    union = na + nb - bo
    return out.select("source_a", "source_b", bo.cast("bigint").alias("both"),
                      (na - bo).cast("bigint").alias("only_a"), (nb - bo).cast("bigint").alias("only_b"),
                      F.when(union > 0, bo / union).cast("double").alias("jaccard"))


def cross_source_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Tax numbers whose records in two or more sources disagree on name or city."""
    snap = party_snapshot(spark, root).where(F.col("tax_no").isNotNull())
    snap = snap.withColumn("_name", compare_name("full_name"))
    g = snap.groupBy("tax_no").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("_name").alias("n_names"),
        F.count_distinct("city").alias("n_cities"),
        F.sort_array(F.collect_set("source_id")).alias("sources"))
    return g.where((F.size("sources") >= 2) & ((F.col("n_names") > 1) | (F.col("n_cities") > 1))) \
            .select("tax_no", "n_records", "n_names", "n_cities", "sources")


def match_candidates_of(snap: DataFrame) -> DataFrame:
    """Pairs of records from different sources sharing a tax number or an
    e-mail, each unordered pair once in (source_id, party_key) order.  Pairs
    come from equi-joins on each identifier (blocking), never from all pairs."""
    cols = ["source_id", "party_key", "tax_no", "email", "phone", "full_name"]
    s = snap.select(*cols)
    a = s.select(*[F.col(c).alias(f"{c}_a") for c in cols])
    b = s.select(*[F.col(c).alias(f"{c}_b") for c in cols])
    order = (F.col("source_id_a") < F.col("source_id_b"))
    pairs = None
    for ident in ("tax_no", "email"):
        j = (a.where(F.col(f"{ident}_a").isNotNull())
              .join(b, F.col(f"{ident}_a") == F.col(f"{ident}_b"))
              .where(order)
              .select("source_id_a", "party_key_a", "source_id_b", "party_key_b"))
        pairs = j if pairs is None else pairs.unionByName(j)
    pairs = pairs.distinct()
    pairs = (pairs.join(a, ["source_id_a", "party_key_a"]).join(b, ["source_id_b", "party_key_b"]))
    def eq(c):
        return F.coalesce(F.col(f"{c}_a") == F.col(f"{c}_b"), F.lit(False))

    return pairs.select(F.col("source_id_a").alias("source_a"), F.col("party_key_a").alias("key_a"),
                        F.col("source_id_b").alias("source_b"), F.col("party_key_b").alias("key_b"),
                        eq("tax_no").alias("same_tax"), eq("email").alias("same_email"),
                        eq("phone").alias("same_phone"), eq("full_name").alias("name_equal"))


def party_match_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Candidate record pairs for merging across sources."""
    return match_candidates_of(party_snapshot(spark, root))


def resolve(snap: DataFrame) -> DataFrame:
    """Connected components of records linked by shared tax number or
    e-mail; the party id is the component's smallest (source_id, party_key)."""
    node = F.struct("source_id", "party_key")
    tokens = snap.select(node.alias("node"), F.explode(F.array(
        F.when(F.col("tax_no").isNotNull(), F.concat(F.lit("t:"), "tax_no")),
        F.when(F.col("email").isNotNull(), F.concat(F.lit("e:"), "email")))).alias("token"))
    labels = connected_components(tokens, "node", "token")
    sized = labels.join(labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size")), "label")
    return sized.select(F.col("node.source_id").alias("source_id"), F.col("node.party_key").alias("party_key"),
                        F.concat(F.col("label.source_id").cast("string"), F.lit(":"),
                                 F.col("label.party_key")).alias("party_id"),
                        "component_size")


def resolve_parties(spark: SparkSession, root: str) -> DataFrame:
    """Source records grouped into real-world parties."""
    return resolve(party_snapshot(spark, root))


def golden_of(snap: DataFrame, parties: DataFrame) -> DataFrame:
    """One record per party; each attribute from the member with the latest
    updated_at holding a value (ties: smaller source_id, then party_key)."""
    m = snap.join(parties.select("source_id", "party_key", "party_id"), ["source_id", "party_key"])
    rank = F.struct((-F.unix_micros("updated_at")).alias("t"), "source_id", "party_key")

    def pick(c):
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), rank)).alias(c)

    attrs = m.groupBy("party_id").agg(
        *[pick(c) for c in ("full_name", "tax_no", "email", "phone", "city")],
        F.count_distinct("source_id").alias("n_sources"),
        F.sort_array(F.collect_list(F.concat(F.col("source_id").cast("string"), F.lit(":"),
                                             "party_key"))).alias("member_keys"))
    kinds = (m.where(F.col("kind").isNotNull()).groupBy("party_id", "kind").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("party_id").agg(F.min_by("kind", F.struct(-F.col("n"), F.col("kind"))).alias("kind")))
    out = attrs.join(kinds, "party_id", "left")
    return out.select("party_id", "kind", "full_name", "tax_no", "email", "phone", "city", "n_sources",
                      "member_keys")


def golden_party_records(spark: SparkSession, root: str) -> DataFrame:
    """The consolidated record of every resolved party."""
    snap = party_snapshot(spark, root)
    return golden_of(snap, resolve(snap))


def write_golden_party_records(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Write the consolidated party table."""
    out = out or work_path(spark, "golden_parties")
    write_table(golden_party_records(spark, root), out)
    return out


def published_golden_records(spark: SparkSession, root: str) -> DataFrame:
    """Write the consolidated party table and return it as written."""
    return spark.read.parquet(write_golden_party_records(spark, root))


def orphan_payments(spark: SparkSession, root: str) -> DataFrame:
    """Current payments whose payer is missing or unknown to its source."""
    cur = current(load(spark, root, "payments"), columns=("source_id", "ext_party_id"))
    keys = (load(spark, root, "party_records")
            .select("source_id", party_key("ext_id").alias("party_key")).distinct()
            .withColumn("_known", F.lit(True)))
    j = cur.join(keys, ["source_id", "party_key"], "left")
    missing = F.col("party_key").isNull() | (F.col("party_key") == "")
    reason = F.when(missing, "missing").when(F.col("_known").isNull(), "unknown")
    return j.withColumn("reason", reason).where(F.col("reason").isNotNull()) \
            .select("pay_id", "source_id", "party_key", "reason")


def enrich_payments(spark: SparkSession, root: str) -> DataFrame:
    """Current payments with source and payer attributes, never multiplying
    rows: both dimensions are unique on their join keys."""
    cur = current(load(spark, root, "payments"),
                  columns=("source_id", "ext_party_id", "txn_time", "amount", "currency", "status"))
    src = checked_broadcast(load(spark, root, "source_systems").select("source_id", "code", "kind", "region_name"))
    snap = party_snapshot(spark, root).select("source_id", "party_key", F.col("kind").alias("party_kind"), "city")
    out = cur.join(src, "source_id", "left").join(snap, ["source_id", "party_key"], "left")
    return out.select("pay_id", "source_id", "party_key", "txn_time", "amount", "currency", "status", "code",
                      "kind", "region_name", "party_kind", "city")

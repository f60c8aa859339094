"""Change-data operators: upserts, validity histories and reconciliation.

``upsert`` resolves a target snapshot and a change feed in one hash
aggregation per key (``max_by`` over a version ordering), so it needs no
``MERGE`` support from the storage format and returns a new snapshot that is
written as a new table version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str], order: Sequence[str],
           delete: Column | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """Apply ``changes`` to ``target``: per key the candidate with the
    greatest ``order`` tuple wins; if the winner is a delete the key is
    removed.

    Both inputs must have the columns of ``order`` (use a source-rank column
    to decide ties between target and changes).  ``delete`` marks delete
    rows of ``changes``.  Applying the same changes twice leaves the result
    unchanged, and the input order of changes does not matter.
    """
    keys = list(keys)
    ch = changes.withColumn("_del", delete if delete is not None else F.lit(False))
    tg = target.withColumn("_del", F.lit(False))
    both = tg.unionByName(ch, allowMissingColumns=True)
    keep = [c for c in (keep or both.columns) if c not in keys]
    if "_del" not in keep:
        keep.append("_del")
    rank = F.struct(*[F.col(c) for c in order])
    win = both.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in keep]), rank).alias("_w"))
    out = win.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in keep])
    return out.where(~F.col("_del")).drop("_del")


def build_history(events: DataFrame, keys: Sequence[str], order: str, ts: str,
                  tracked: Sequence[str], is_delete: Column) -> DataFrame:
    """Collapse each key's ordered events into validity intervals.

    Consecutive events with equal ``tracked`` values (null equals null) form
    one interval ``[valid_from, valid_to)``; a delete ends the current
    interval without opening one, and the current interval has a null
    ``valid_to``.  The window runs per key over that key's events.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    ev = events.withColumn("_del", is_delete)
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    prev_del = F.lag("_del").over(w)
    starts = ~F.col("_del") & (prev_del.isNull() | prev_del | ~same)
    marked = ev.withColumn("_start", starts)
    bounds = marked.where(F.col("_start") | F.col("_del"))
    bounds = bounds.withColumn("valid_to", F.lead(ts).over(w))
    out = bounds.where(F.col("_start")).withColumnRenamed(ts, "valid_from")
    return out.select(*keys, *tracked, "valid_from", "valid_to", F.col(order).alias(f"first_{order}"))


def reconcile(left: DataFrame, right: DataFrame, keys: Sequence[str],
              compare: Sequence[str]) -> DataFrame:
    """Label every key of either side added, removed, changed or same, with
    the sorted names of the differing columns (null equals null)."""
    keys = list(keys)
    lsel = left.select(*keys, *[F.col(c).alias(f"_l_{c}") for c in compare], F.lit(True).alias("_inl"))
    rsel = right.select(*keys, *[F.col(c).alias(f"_r_{c}") for c in compare], F.lit(True).alias("_inr"))
    j = lsel.join(rsel, keys, "full")
    diffs = [F.when(~F.col(f"_l_{c}").eqNullSafe(F.col(f"_r_{c}")), F.lit(c)) for c in sorted(compare)]
    cols = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    both = F.col("_inl").isNotNull() & F.col("_inr").isNotNull()
    state = (F.when(F.col("_inl").isNull(), "added").when(F.col("_inr").isNull(), "removed")
              .when(F.size(cols) > 0, "changed").otherwise("same"))
    empty = F.array().cast("array<string>")
    return j.select(*keys, state.alias("state"),
                    F.when(both, cols).otherwise(empty).alias("changed_cols"))


def union_sources(sources: dict[str, DataFrame], renames: dict[str, dict[str, str]] | None = None,
                  tag: str = "origin") -> DataFrame:
    """Stack sources by column name, tagging each row with its source name;
    columns a source lacks become null."""
    out = None
    for name, df in sources.items():
        for a, b in (renames or {}).get(name, {}).items():
            df = df.withColumnRenamed(a, b)
        df = df.withColumn(tag, F.lit(name))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out

"""Keeping one row per key.

``latest_per_key`` picks the winning row of each key with ``max_by`` in a grouped aggregation instead of
``row_number`` over a window: rows are combined in every task before the shuffle, so a key that holds a
third of all rows never meets in one task.  As the winning row may hold strings, Spark sorts by key for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def _cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   keep: Sequence[str] | None = None,
                   extra: Sequence[Column] = ()) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` compares lexicographically, greatest wins; negate a numeric
    column to prefer the smallest.  ``keep`` lists the columns carried from
    the winning row (default: all non-key columns), so unused columns are
    pruned from the scan.  ``extra`` adds aggregates over all rows of the key
    (such as counts of lines).
    """
    keys = list(keys)
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    order_cols = _cols(order)
    rank = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])
    payload = F.struct(*[F.col(c) for c in keep]) if keep else F.lit(None)
    agg = df.groupBy(*keys).agg(F.max_by(payload, rank).alias("_win"), *extra)
    out = [F.col(k) for k in keys] + [F.col(f"_win.{c}").alias(c) for c in keep]
    out += [F.col(e) for e in agg.columns if e not in keys and e != "_win"]
    return agg.select(*out)


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep the first row per key under a total order (greatest ``order_by``)."""
    return latest_per_key(df, keys, order_by)


def distinct_lines(df: DataFrame) -> DataFrame:
    """Identical redelivered lines counted once."""
    return df.dropDuplicates()

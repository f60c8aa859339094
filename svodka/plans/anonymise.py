"""Publishing party balances so that nobody can be told apart from some others.

Parties are cut into groups by source, city and day of their last update, each time near the middle of the attribute that
can be cut most evenly, until no cut leaves enough parties on both sides. A published row shows its group's ranges only.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F

from svodka.functions.times import utc_date
from svodka.plans.parties import party_snapshot
from svodka.session import cut_lineage

# Ship this module's code with the tasks, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_PARTIES = 10
TASK_ROWS = 50_000  # far more than the least size of a group
EXTRACT = "source_from int, source_to int, city_from string, city_to string, updated_from date, updated_to date, balance decimal(18,2)"


def split_evenly(columns: np.ndarray, least: int) -> Iterator[np.ndarray]:
    """Groups of at least `least` rows that can't be cut further; `columns` has the rank of each row's value in each attribute."""
    todo = [np.arange(columns.shape[1])] if columns.shape[1] >= least else []
    while todo:
        rows, best = todo.pop(), (0, None, None)
        for column in columns:
            values = np.sort(column[rows])
            cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
            smaller = np.minimum(cuts, len(rows) - cuts)
            if len(cuts) and smaller.max() >= max(least, best[0] + 1):
                best = smaller.max(), column, values[cuts[smaller.argmax()]]
        if best[1] is None:
            yield rows
        else:
            below = best[1][rows] < best[2]
            todo += [rows[below], rows[~below]]


def _ranks(values: list) -> tuple[list, np.ndarray]:
    """The distinct values in order, nulls first, and the rank of each row's."""
    known = sorted(set(values), key=lambda value: (value is not None, value if value is not None else 0))
    places = {value: i for i, value in enumerate(known)}
    return known, np.array([places[value] for value in values])


def extract(parties: DataFrame, least: int = LEAST_PARTIES) -> DataFrame:
    """The balances of `parties` with the ranges of their groups; empty if there are fewer than `least`.

    `parties` has `source_id`, `city`, `updated_on` and `balance`. They are first cut into ranges of days with about
    `TASK_ROWS` parties or more, so many parties of one source or city are shared by several tasks."""
    parties = cut_lineage(parties.select("source_id", "city", "updated_on", "balance"))
    starts, held = [], 0
    days = parties.groupBy("updated_on").count().orderBy(F.asc_nulls_first("updated_on")).collect()
    left = sum(day["count"] for day in days)
    for day in days:
        if not starts or (held >= TASK_ROWS and left >= TASK_ROWS):
            starts.append(day["updated_on"])
            held = 0
        held, left = held + day["count"], left - day["count"]
    piece = sum((F.when(F.col("updated_on") >= F.lit(start), 1).otherwise(0) for start in starts[1:]), F.lit(0))

    def publish(rows: pd.DataFrame) -> pd.DataFrame:
        known, ranks = zip(*(_ranks([None if pd.isna(v) else v for v in rows[name]]) for name in ("source_id", "city", "updated_on")), strict=True)
        parts = []
        for group in split_evenly(np.vstack(ranks), least):
            ends = [values[place] for values, rank in zip(known, ranks, strict=True) for place in (rank[group].min(), rank[group].max())]
            parts.append(pd.DataFrame({i: pd.Series([end] * len(group), dtype=object) for i, end in enumerate(ends)} | {6: rows["balance"].to_numpy()[group]}))
        found = pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({i: pd.Series([], dtype=object) for i in range(7)})
        return found.set_axis([column.split()[0] for column in EXTRACT.split(", ")], axis=1)

    return parties.groupBy(piece.alias("piece")).applyInPandas(publish, EXTRACT)


def anonymised_party_extract(spark: SparkSession, root: str) -> DataFrame:
    """Every party's balance, with ranges of source, city and day that at least ten parties share."""
    return extract(party_snapshot(spark, root).withColumn("updated_on", utc_date("updated_at")))

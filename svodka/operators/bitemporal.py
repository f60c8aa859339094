"""Histories on two time axes: when a state was valid, and when it was known.

Every line of a key says that from a time on its values held, and at some moment the line became known. Of
the lines known by then, the one of highest rank that has begun decides the state at any time. So a line that
arrives later can correct the past, but not what was known before it arrived.

A key's lines are read once, in the order in which they became known, and only the spans around a new line are
compared. Memory holds the current spans of one key, not its lines.
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Ship this module's code with the tasks, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS = 10_000


class Timeline:
    """The states of one key as they are known, and since when each span of them has stood."""

    def __init__(self) -> None:
        self.times: list[int] = []  # each has a higher rank than those before
        self.ranks: list[int] = []
        self.states: list[tuple | None] = []
        self.since: dict[tuple, int] = {}
        self.ended: dict[tuple, int] = {}
        self.now: int | None = None

    def _spans(self, start: int, end: int) -> set[tuple]:
        """The longest spans of equal state from place `start` to `end`, both of which are ends of such spans."""
        firsts = [i for i in range(start, end) if i == start or self.states[i] != self.states[i - 1]]
        stops = [self.times[i] if i < len(self.times) else None for i in [*firsts[1:], end][:len(firsts)]]
        return {(self.times[i], stop, self.states[i]) for i, stop in zip(firsts, stops, strict=True) if self.states[i] is not None}

    def add(self, time: int, rank: int, state: tuple | None) -> None:
        """Take in a line that is known from `now` on; a state of None says that there is none."""
        before = bisect_right(self.times, time)
        if before and self.ranks[before - 1] > rank:
            return
        start = before - (before > 0 and self.times[before - 1] == time)
        end = before
        while end < len(self.times) and self.ranks[end] < rank:
            end += 1
        left, right = max(start - 1, 0), min(end + 1, len(self.times))
        while left and self.states[left - 1] == self.states[left]:
            left -= 1
        while right < len(self.times) and self.states[right] == self.states[right - 1]:
            right += 1
        old = self._spans(left, right)
        for column, value in ((self.times, time), (self.ranks, rank), (self.states, state)):
            column[start:end] = [value]
        new = self._spans(left, right - (end - start) + 1)
        for span in old - new:
            self.ended[span] = self.since.pop(span)
        for span in new - old:
            self.since[span] = self.ended.pop(span, self.now)

    def move_to(self, now: int | None) -> Iterator[tuple]:
        """Go on to a later moment; gives the spans that ended at the last one, and with None also those that still stand."""
        yield from ((span, start, self.now) for span, start in self.ended.items() if start < self.now)
        self.ended, self.now = {}, now
        if now is None:
            yield from ((span, start, None) for span, start in self.since.items())


def known_history(lines: DataFrame, keys: Sequence[str], tracked: Sequence[str], rank: Sequence[Column], valid_at: str,
                  known_at: str, deleted: str) -> DataFrame:
    """One row per span `[valid_from, valid_to)` of equal `tracked` values and period `[known_from, known_to)` in which it stands.

    Of several lines the greatest `rank` wins; a `deleted` line says that there is no state. Open ends are null. Lines
    without a time on either axis are left out, and equal lines count once."""
    fields = {f.name: f for f in lines.schema}
    times = ("valid_from", "valid_to", "known_from", "known_to")
    schema = T.StructType([*(fields[name] for name in [*keys, *tracked]), *(T.StructField(name, T.LongType()) for name in times)])
    arrow = to_arrow_schema(schema)

    def histories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, timeline, rows = None, Timeline(), []

        def keep(now: int | None) -> None:
            rows.extend((*key, *state, start, stop, since, until) for (start, stop, state), since, until in timeline.move_to(now))

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array([row[i] for row in rows], field.type) for i, field in enumerate(arrow)], schema=arrow)

        for batch in batches:
            for line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                own, state, (valid, known, place, gone) = line[:len(keys)], line[len(keys):-4], line[-4:]
                if own != key:
                    if key is not None:
                        keep(None)
                    key, timeline = own, Timeline()
                    timeline.now = known
                elif known != timeline.now:
                    keep(known)
                timeline.add(valid, place, None if gone else state)
                if len(rows) >= ROWS:
                    yield batch_of(rows)
                    rows.clear()
        if key is not None:
            keep(None)
        yield batch_of(rows)

    order = Window.partitionBy(*keys).orderBy(*rank)
    ranked = (lines.where(F.col(valid_at).isNotNull() & F.col(known_at).isNotNull())
              .select(*keys, *tracked, F.unix_micros(valid_at).alias("_valid"), F.unix_micros(known_at).alias("_known"),
                      F.row_number().over(order).alias("_rank"), F.coalesce(deleted, F.lit(False)).alias("_deleted"))
              .sortWithinPartitions(*keys, "_known", "_rank"))
    return ranked.mapInArrow(histories, schema).withColumns({name: F.timestamp_micros(name) for name in times})


def as_known(history: DataFrame, valid_at: Column, known_at: Column) -> DataFrame:
    """The states at the time `valid_at` as they were known at `known_at`."""
    def within(time: Column, start: str, end: str) -> Column:
        return (F.col(start) <= time) & (F.col(end).isNull() | (F.col(end) > time))

    return history.where(within(valid_at, "valid_from", "valid_to") & within(known_at, "known_from", "known_to"))

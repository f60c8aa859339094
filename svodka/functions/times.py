"""UTC days and hours of instants, whatever time zone the session shows them in."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

DAY_MICROS = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / DAY_MICROS).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(DAY_MICROS)) / 3_600_000_000).cast("int")


def utc_month(ts: Column | str) -> Column:
    """The first day of the UTC month."""
    return F.trunc(utc_date(ts), "month")

"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a zone-less timestamp, read as UTC."""
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )


def ntz_epoch_minutes(ts: Column) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a zone-less timestamp."""
    return F.floor(ntz_epoch_seconds(ts) / 60).cast("bigint")


def ltz_epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch of an instant (a zoned timestamp)."""
    return F.unix_seconds(ts)


def hour_start(ts: Column) -> Column:
    """A zone-less timestamp truncated to its hour, kept zone-less."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def bar_timestamp(date: Column, time: Column) -> Column:
    """Zone-less bar time from validated ``yyyy.MM.dd`` and ``HH:mm`` texts (zero seconds)."""
    def part(c: Column, i: int, n: int) -> Column:
        return F.substring(c, i, n).cast("int")

    return F.make_timestamp_ntz(part(date, 1, 4), part(date, 6, 2), part(date, 9, 2),
                                part(time, 1, 2), part(time, 4, 2), F.lit(0))

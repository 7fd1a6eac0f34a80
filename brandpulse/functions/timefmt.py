"""Time helpers shared by sessions and reports."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_time(value: dt.datetime | str) -> Column:
    """A timezone-free literal. It goes through text, which no session zone shifts."""
    return F.lit(str(value)).cast("timestamp_ntz")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970 of a timezone-free timestamp."""
    return F.timestamp_diff("MICROSECOND", local_time("1970-01-01 00:00:00"), ts)


def micros_between(start: Column, end: Column) -> Column:
    """Whole microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", start, end)


def month_bucket(d: Column) -> Column:
    """Month dimension, ``yyyyMM``."""
    return F.date_format(d, "yyyyMM")


def day_bucket(d: Column) -> Column:
    """Day dimension, ``yyyyMMdd``."""
    return F.date_format(d, "yyyyMMdd")


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar days."""

    start: dt.date
    end: dt.date

    @classmethod
    def of(cls, start: str, end: str) -> "Period":
        return cls(dt.date.fromisoformat(start), dt.date.fromisoformat(end))

    def contains_date(self, d: Column) -> Column:
        return d.between(F.lit(self.start), F.lit(self.end))

    def starts_at(self) -> Column:
        """Midnight at the start of the first day."""
        return local_time(dt.datetime.combine(self.start, dt.time()))

    def ends_at(self) -> Column:
        """Midnight after the last day."""
        return local_time(dt.datetime.combine(self.end + dt.timedelta(days=1), dt.time()))

    def months(self) -> list["Period"]:
        """The period cut at the ends of months."""
        parts, start = [], self.start
        while start <= self.end:
            following = (start.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
            parts.append(Period(start, min(self.end, following - dt.timedelta(days=1))))
            start = following
        return parts

    def contains_ts(self, ts: Column) -> Column:
        """True for timestamps from the first day's midnight up to the last day's end."""
        return (ts >= self.starts_at()) & (ts < self.ends_at())

    def compact(self) -> tuple[str, str]:
        """Start and end as ``yyyyMMdd`` strings, as used in report file names."""
        return self.start.strftime("%Y%m%d"), self.end.strftime("%Y%m%d")

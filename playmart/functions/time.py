"""Calendar expressions over zone-less timestamps.

Epoch milliseconds become ``TIMESTAMP_NTZ`` by adding them to the zone-less
epoch, so the wall-clock value is UTC whatever the session time zone is. All
calendar parts are taken from that zone-less value, so they are UTC parts too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: str | Column) -> Column:
    """Epoch milliseconds (integral or decimal) as a UTC ``timestamp_ntz``, exact to the ms."""
    return F.timestamp_add("MILLISECOND", _c(ms).cast("bigint"),
                          F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_day(ms: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.to_date(epoch_ms_to_timestamp(ms))


def hour_of(ts: str | Column) -> Column:
    return F.hour(_c(ts))


def day_of(ts: str | Column) -> Column:
    return F.dayofmonth(_c(ts))


def iso_week_of(ts: str | Column) -> Column:
    """ISO-8601 week number (2018-12-31 is week 1)."""
    return F.weekofyear(_c(ts))


def month_of(ts: str | Column) -> Column:
    return F.month(_c(ts))


def year_of(ts: str | Column) -> Column:
    """Calendar year (2018-12-31 is 2018, although it lies in ISO week 1 of 2019)."""
    return F.year(_c(ts))


def weekday_number(ts: str | Column) -> Column:
    """Day of the week, 0 Sunday to 6 Saturday (Spark's ``dayofweek`` starts at 1)."""
    return F.dayofweek(_c(ts)) - 1


def weekday_text(ts: str | Column) -> Column:
    return weekday_number(ts).cast("string")


def iso_week_start(d: str | Column) -> Column:
    """Monday of the ISO week that holds date ``d``."""
    d = _c(d)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def hour_start(ts: str | Column) -> Column:
    """Start of the UTC clock hour of a zone-less timestamp, still zone-less."""
    t = _c(ts)
    return F.timestamp_add("HOUR", F.hour(t), F.to_date(t).cast("timestamp_ntz"))


def file_date(source_file: str | Column) -> Column:
    """The ``YYYY-MM-DD`` date embedded in a daily log file's name."""
    return F.to_date(F.regexp_extract(_c(source_file), r"(\d{4}-\d{2}-\d{2})", 1))


def calendar_parts(ts: str | Column) -> list[Column]:
    """The six calendar columns of the time dimension, typed as the table declares."""
    t = _c(ts)
    return [
        hour_of(t).cast("int").alias("hour"),
        day_of(t).cast("int").alias("day"),
        iso_week_of(t).cast("int").alias("week"),
        month_of(t).cast("int").alias("month"),
        year_of(t).cast("int").alias("year"),
        weekday_text(t).alias("weekday"),
    ]

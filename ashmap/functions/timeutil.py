"""Time expressions that do not depend on the session time zone.

Calendar fields are taken in UTC from epoch arithmetic, and text is parsed with an explicit
UTC offset, so results are the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATETIME_SPACE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATETIME_T_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> _dt.datetime:
    """A timezone-aware UTC datetime, for parameters."""
    return _dt.datetime(year, month, day, hour, minute, second, tzinfo=_dt.timezone.utc)


def ts_lit(value: _dt.datetime) -> Column:
    """A timestamp literal; naive datetimes are read as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def from_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def floor_div(value: Column, width: int) -> Column:
    """Exact floor division of a long by a positive constant, also for negative values."""
    return (value - F.pmod(value, F.lit(width))).cast("long") / F.lit(width)


def utc_epoch_day(ts: Column) -> Column:
    us = F.unix_micros(ts)
    return ((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(utc_epoch_day(ts).cast("int"))


def utc_hour(ts: Column) -> Column:
    return (F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_day_of_week(ts: Column) -> Column:
    """Sunday = 0 ... Saturday = 6 (1970-01-01 was a Thursday)."""
    return F.pmod(utc_epoch_day(ts) + F.lit(4), F.lit(7)).cast("int")


def utc_month(ts: Column) -> Column:
    return F.month(utc_date(ts))


def utc_month_start(ts: Column) -> Column:
    d = utc_date(ts)
    return F.make_timestamp(F.year(d), F.month(d), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def parse_utc(text: Column, pattern: str) -> Column:
    """Parse ``text`` with a java.time ``pattern`` as a UTC instant; NULL when it does not fit."""
    return F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(pattern + "Z"))


def parse_date_or_datetime(text: Column) -> Column:
    """'YYYY-MM-DD' (midnight), 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM:SS', UTC; else NULL."""
    t = F.trim(text)
    return (F.when(t.rlike(DATE_RE), parse_utc(t, "yyyy-MM-dd"))
            .when(t.rlike(DATETIME_SPACE_RE), parse_utc(t, "yyyy-MM-dd HH:mm:ss"))
            .when(t.rlike(DATETIME_T_RE), parse_utc(t, "yyyy-MM-dd'T'HH:mm:ss")))

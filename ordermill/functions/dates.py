"""Date and time columns that do not depend on the session time zone.

Processed tables store each calendar date as a timestamp at 00:00:00 UTC. Casting between dates and timestamps in
Spark uses the session zone, so these helpers go through epoch days and seconds instead; they stay JVM-side and
inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_to_utc_timestamp(c) -> Column:
    """Date -> timestamp at 00:00:00 UTC of that date; NULL stays NULL."""
    return F.timestamp_seconds(F.unix_date(_col(c)).cast("long") * _SECONDS_PER_DAY)


def utc_date(c) -> Column:
    """Calendar date (UTC) of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / _SECONDS_PER_DAY).cast("int"))


def month_start(date_col) -> Column:
    """First day of the month of a date column."""
    return F.trunc(_col(date_col), "month")


def day_diff(end, start) -> Column:
    """Whole calendar days from ``start`` to ``end`` (both dates)."""
    return F.datediff(_col(end), _col(start))


def utc_text(c) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss`` of its UTC wall time."""
    secs = F.unix_seconds(_col(c))
    day = F.date_from_unix_date(F.floor(secs / _SECONDS_PER_DAY).cast("int"))
    sod = secs - F.floor(secs / _SECONDS_PER_DAY) * _SECONDS_PER_DAY
    return F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(day, "yyyy-MM-dd"),
        (sod / 3600).cast("int"),
        ((sod % 3600) / 60).cast("int"),
        (sod % 60).cast("int"),
    )


def lit_date(value) -> Column:
    """A date literal from ``datetime.date`` or ``yyyy-MM-dd`` text."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def lit_utc_timestamp(value) -> Column:
    """A timestamp literal for a UTC wall time given as ``datetime`` or ISO text."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))

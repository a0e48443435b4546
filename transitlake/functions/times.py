"""Time keys and ISO-8601 parsing. Jobs run with the session time zone set to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date and time of day must both be present; the rest (fraction, Z, offset) is
# left to Spark's timestamp cast, which honours the offset.
_ISO_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"


def hour_keys(ts: Column) -> dict[str, Column]:
    """``dt`` (yyyy-MM-dd) and two-digit ``hr`` of a timestamp's UTC hour."""
    return {"dt": F.date_format(ts, "yyyy-MM-dd"), "hr": F.date_format(ts, "HH")}


def hour_start(dt: Column, hr: Column) -> Column:
    """Start of the UTC hour named by ``dt`` and ``hr``; NULL when they do not parse."""
    return F.try_to_timestamp(F.concat_ws(" ", dt, hr), F.lit("yyyy-MM-dd H"))


def iso_instant(text: Column) -> Column:
    """An ISO-8601 instant (``Z`` or a numeric offset, fractions kept); NULL when unreadable."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_ISO_PREFIX), trimmed.try_cast("timestamp"))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double, microseconds kept."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def millis_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole milliseconds, truncated toward zero."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    return F.when(diff >= 0, F.floor(diff / 1000)).otherwise(-F.floor(-diff / 1000)).cast("bigint")

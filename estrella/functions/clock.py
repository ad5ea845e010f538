"""Event times and durations as whole seconds.

An event time is a date plus a time-of-day text. Internally it is a nullable
count of seconds since 1970-01-01 (a plain ``long``), which makes milestone
folds cheap ``min``/``max`` aggregates and keeps every computation independent
of the session time zone. Helpers turn seconds back into dates, ``HH:MM:SS``
texts and ``timestamp_ntz`` values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid time of day: HH:MM:SS with hours 00-23, minutes and seconds 00-59,
# optionally followed by a dot and fractional digits, which are dropped.
TIME_OF_DAY_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?\z"

SECONDS_PER_DAY = 86400


def idiv(a: Column, b: int) -> Column:
    """Floor division of a long column by a positive constant, exact."""
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b))


def _div(a: Column, b: int) -> Column:
    """Integer division of a non-negative long column."""
    return F.call_function("div", a, F.lit(b))


def _pad2(x: Column) -> Column:
    """A value 0-99 as two digits."""
    return F.lpad(x.cast("string"), 2, "0")


def hms_text(total: Column) -> Column:
    """Non-negative seconds as ``HH:MM:SS``; hours are unbounded and never truncated."""
    hours = _div(total, 3600).cast("string")
    return F.concat(F.when(F.length(hours) < 2, F.concat(F.lit("0"), hours)).otherwise(hours), F.lit(":"),
                    _pad2(_div(total, 60) % 60), F.lit(":"), _pad2(total % 60))


def valid_time_of_day(hora: Column) -> Column:
    return F.coalesce(hora.rlike(TIME_OF_DAY_PATTERN), F.lit(False))


def event_seconds(fecha: Column, hora: Column) -> Column:
    """Seconds since the epoch of ``fecha`` at ``hora``; NULL if either is missing or invalid.

    Fractions of a second are dropped before anything else.
    """
    clock = (F.substring(hora, 1, 2).cast("long") * 3600
             + F.substring(hora, 4, 2).cast("long") * 60
             + F.substring(hora, 7, 2).cast("long"))
    days = F.unix_date(fecha).cast("long")
    return F.when(fecha.isNotNull() & valid_time_of_day(hora),
                  days * SECONDS_PER_DAY + clock)


def seconds_of_timestamp(ts: Column) -> Column:
    """Whole seconds since the epoch of a ``timestamp_ntz`` (fraction dropped)."""
    days = F.unix_date(F.to_date(ts)).cast("long")
    clock = (F.hour(ts).cast("long") * 3600 + F.minute(ts).cast("long") * 60
             + F.floor(F.second(ts)).cast("long"))
    return days * SECONDS_PER_DAY + clock


def seconds_to_date(secs: Column) -> Column:
    return F.date_from_unix_date(idiv(secs, SECONDS_PER_DAY).cast("int"))


def time_of_day(secs: Column) -> Column:
    """Seconds since midnight of an epoch-seconds value."""
    return F.pmod(secs, F.lit(SECONDS_PER_DAY))


def clock_of_day(tod: Column) -> Column:
    """``HH:MM:SS`` of a time of day in seconds (0-86399)."""
    return F.concat(_pad2(_div(tod, 3600)), F.lit(":"), _pad2(_div(tod, 60) % 60), F.lit(":"), _pad2(tod % 60))


def seconds_to_clock(secs: Column) -> Column:
    """``HH:MM:SS`` time of day of an epoch-seconds value."""
    return clock_of_day(time_of_day(secs))


def seconds_to_hour(secs: Column) -> Column:
    return idiv(F.pmod(secs, F.lit(SECONDS_PER_DAY)), 3600).cast("int")


def seconds_to_ntz(secs: Column) -> Column:
    """``timestamp_ntz`` of an epoch-seconds value."""
    return F.timestamp_add("SECOND", secs, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def duration_text(secs: Column) -> Column:
    """Seconds as ``HH:MM:SS`` with unbounded hours; a missing duration is ``00:00:00``."""
    return hms_text(F.coalesce(secs, F.lit(0).cast("long")))


def duration_seconds(text: Column) -> Column:
    """Seconds of an ``H+:MM:SS`` duration text (the inverse of :func:`duration_text`)."""
    parts = F.split(text, ":")
    return (F.element_at(parts, 1).cast("long") * 3600
            + F.element_at(parts, 2).cast("long") * 60
            + F.element_at(parts, 3).cast("long"))


def nonzero_seconds(text: Column) -> Column:
    """Seconds of a published duration, NULL when it reads ``00:00:00``.

    Published durations write missing, unparsable and true-zero values alike as
    ``00:00:00``; reports leave all three out.
    """
    return F.when(text != F.lit("00:00:00"), duration_seconds(text))

"""Planned and worked hours, as native column expressions.

Labor dates arrive as text. A value parses only as ``YYYY-MM-DD`` then ``T`` or one space
then ``HH:MM`` with optional ``:SS``, after trimming, and only if it names a real calendar
time. Null or blank text is *missing*; anything else that fails is *unparsable*. Times are
wall-clock (``timestamp_ntz``): no zone or daylight shift applies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WALLCLOCK = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2})?$"
_DURATION = r"^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$"


def is_missing_text(text: Column) -> Column:
    """Null, empty or white-space-only text."""
    return text.isNull() | (F.trim(text) == F.lit(""))


def parse_wallclock(text: Column) -> Column:
    """The wall-clock time the text names, or null when missing or unparsable."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_WALLCLOCK), trimmed.try_cast("timestamp_ntz"))


def is_unparsable(text: Column) -> Column:
    """Present (not missing) text that does not parse as a wall-clock time."""
    return ~is_missing_text(text) & parse_wallclock(text).isNull()


def entry_seconds(start: Column, end: Column) -> Column:
    """Worked seconds of one labor entry.

    Null if either date is unparsable; otherwise 0 if either is missing or the end comes
    before the start; otherwise end minus start. ``greatest(null, 0)`` is 0, so the bad
    input test must come first.
    """
    t0 = parse_wallclock(start)
    t1 = parse_wallclock(end)
    seconds = F.timestamp_diff("SECOND", t0, t1)
    return (
        F.when(is_unparsable(start) | is_unparsable(end), F.lit(None).cast("bigint"))
        .when(t0.isNull() | t1.isNull(), F.lit(0).cast("bigint"))
        .otherwise(F.greatest(seconds, F.lit(0).cast("bigint")))
    )


def seconds_to_hours(seconds: Column) -> Column:
    return seconds.cast("double") / F.lit(3600.0)


def entry_hours(start: Column, end: Column) -> Column:
    """Worked hours of one labor entry (see ``entry_seconds``)."""
    return seconds_to_hours(entry_seconds(start, end))


def planned_hours(text: Column) -> Column:
    """``H:M`` text of two signed integers (spaces allowed around each) as ``H + M/60``.

    There is no range check: ``01:90`` is 2.5 and ``-1:30`` is -0.5. Anything else,
    null and empty included, is 0.
    """
    hours = F.regexp_extract(text, _DURATION, 1).try_cast("double")
    minutes = F.regexp_extract(text, _DURATION, 2).try_cast("double")
    return F.when(text.rlike(_DURATION), hours + minutes / F.lit(60.0)).otherwise(F.lit(0.0))


def is_malformed_duration(text: Column) -> Column:
    """Present duration text that is not two signed integers around one colon."""
    return ~is_missing_text(text) & ~text.rlike(_DURATION)

"""Date and clock expressions of readings.

Readings carry their time as two strings, `date` (yyyy-MM-dd) and `time` (HH:mm).
The producer cuts its poll clock to the minute; the consumer validates the date
and rewrites it zero-padded, leaving the time unchecked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A 4-digit year, a month and a day of one or two digits, joined by hyphens.
_DATE_SHAPE = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

_SECONDS_PER_DAY = 86400


def normalize_date(raw: Column) -> Column:
    """`raw` rewritten as zero-padded yyyy-MM-dd, or null when it is no real date.

    The text must be exactly year-month-day with a 4-digit year and one- or
    two-digit month and day, and name a day of the proleptic Gregorian calendar
    from year 1 on; 2026-3-5 becomes 2026-03-05, 2026-02-29 and 2026-03-05 10:00
    give null.
    """
    real = raw.rlike(_DATE_SHAPE) & ~raw.startswith("0000")
    return F.when(real, raw.try_cast("date").cast("string"))


def minute_stamp(ts: Column) -> tuple[Column, Column]:
    """(date, time) strings of the UTC minute holding instant `ts`.

    Computed from the epoch seconds, so the result does not depend on the session
    time zone; seconds and fractions are dropped, never rounded up.
    """
    seconds = F.unix_seconds(ts)
    day = F.floor(seconds / _SECONDS_PER_DAY)
    second_of_day = seconds - day * _SECONDS_PER_DAY
    date = F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd")
    time = F.format_string(
        "%02d:%02d",
        F.floor(second_of_day / 3600).cast("int"),
        F.floor((second_of_day % 3600) / 60).cast("int"),
    )
    return date, time

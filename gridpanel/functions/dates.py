"""Date, month and duration expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridpanel.functions.text import trim_unicode

# An ISO calendar date, optionally followed by one space and a clock time with
# up to six fractional digits.
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"

# 'D days HH:MM:SS' with an optional fraction of up to six digits.
DURATION_PATTERN = r"^(-?[0-9]+) days ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,6}))?$"


def parse_timestamp_text(c: Column) -> Column:
    """Text to ``timestamp_ntz``; anything but a valid ISO date or date-time is NULL.

    The shape is checked by pattern first, so day-first or partial dates never
    reach the cast; the cast then rejects impossible dates such as 2019-02-30.
    """
    t = trim_unicode(c)
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def month_end(ts: Column) -> Column:
    """The last day of the timestamp's month, as a date."""
    return F.last_day(F.to_date(ts))


def month_start(ts: Column) -> Column:
    """The first day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def duration_micros(c: Column) -> Column:
    """A 'D days HH:MM:SS[.ffffff]' text as a whole number of microseconds."""
    parts = [F.regexp_extract(c, DURATION_PATTERN, i) for i in (1, 2, 3, 4, 6)]
    days, hours, minutes, seconds, frac = parts
    whole = (
        ((days.cast("bigint") * 24 + hours.cast("bigint")) * 60 + minutes.cast("bigint")) * 60
        + seconds.cast("bigint")
    )
    micros = F.when(frac == "", F.lit(0)).otherwise(F.rpad(frac, 6, "0").cast("bigint"))
    return F.when(c.rlike(DURATION_PATTERN), whole * 1_000_000 + micros)


def duration_seconds(c: Column) -> Column:
    """A duration text as fractional seconds, exact to the microsecond; NULL stays NULL."""
    return duration_micros(c) / F.lit(1_000_000.0)

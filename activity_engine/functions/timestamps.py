"""Timestamp parsing and activity periods, all in UTC.

Every expression here is a JVM built-in, so it stays inside whole-stage
codegen.  Periods are computed from epoch microseconds and epoch days, which
makes them independent of the session time zone.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted shape of a timestamp text: date, 'T', time, an optional
# fraction of 1 to 6 digits, then 'Z' or a +hh:mm / -hh:mm offset.  Calendar
# validity (no 30 February) is checked by the cast.
_INSTANT = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(\.[0-9]{1,6})?"
    r"(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])"
)
# \z is the end of the text; $ would also match before a last line break.
ISO_INSTANT_PATTERN = rf"^{_INSTANT}\z"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_WEEK = 7 * _MICROS_PER_DAY
# 1970-01-05, the first Monday after the epoch, in microseconds.
_FIRST_MONDAY_MICROS = 4 * _MICROS_PER_DAY


def parse_timestamp(text: Column | str) -> Column:
    """The instant an ISO-8601 text denotes, or null for anything malformed.

    The text must match ``ISO_INSTANT_PATTERN`` exactly -- no surrounding
    spaces, no space instead of 'T', no bare dates or epoch numbers -- and
    name a real calendar date and time.  An offset is applied to reach UTC.
    Never fails on bad input.
    """
    c = F.col(text) if isinstance(text, str) else text
    zulu = c.endswith("Z")
    local = F.substring(c, F.lit(1), F.length(c) - F.when(zulu, 1).otherwise(6))
    minutes = F.substring(c, -5, 2).try_cast("int") * 60 + F.substring(c, -2, 2).try_cast("int")
    ahead = F.when(zulu, 0).when(F.substring(c, -6, 1) == "+", minutes).otherwise(-minutes)
    # the offset is applied by arithmetic, since casts take none over 18 hours
    micros = F.unix_micros(F.concat(local, F.lit("Z")).try_cast("timestamp")) - ahead.cast("long") * 60_000_000
    return F.when(c.rlike(ISO_INSTANT_PATTERN), F.timestamp_micros(micros))


def week_start(ts: Column | str) -> Column:
    """Monday 00:00 UTC of the week holding ``ts``; null stays null."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    offset = F.pmod(micros - F.lit(_FIRST_MONDAY_MICROS), F.lit(_MICROS_PER_WEEK))
    return F.timestamp_micros(micros - offset)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of ``ts`` in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    # whole days first: the quotient is then exact even where microseconds exceed a double's precision
    midnight = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date((midnight / F.lit(_MICROS_PER_DAY)).cast("int"))


def date_start(day: Column | str) -> Column:
    """00:00 UTC of a calendar date, as a timestamp."""
    c = F.col(day) if isinstance(day, str) else day
    return F.timestamp_micros(F.unix_date(c).cast("long") * F.lit(_MICROS_PER_DAY))


def month_start(ts: Column | str) -> Column:
    """First day of the month holding ``ts``, 00:00 UTC; null stays null."""
    return date_start(F.trunc(utc_date(ts), "month"))


def activity_period(ts: Column | str, unit: str) -> Column:
    """Start of the week (Monday) or month holding ``ts``, in UTC."""
    if unit == "week":
        return week_start(ts)
    if unit == "month":
        return month_start(ts)
    raise ValueError(f"unknown activity period {unit!r}; use 'week' or 'month'")


def days_before(ts: Column, days: int) -> Column:
    """``ts`` minus ``days`` times 24 hours."""
    return ts - F.make_dt_interval(F.lit(days))


def window_cutoff(day: Column | str, days: int) -> Column:
    """Start of a ``days``-long window ending at 00:00 UTC of ``day``."""
    return days_before(date_start(day), days)


def landing_text(ts: Column) -> Column:
    """A UTC timestamp written as ``YYYY-MM-DDTHH:MM:SSZ``."""
    day = F.date_format(utc_date(ts), "yyyy-MM-dd")
    micros_of_day = F.pmod(F.unix_micros(ts), F.lit(_MICROS_PER_DAY))
    seconds = F.floor(micros_of_day / F.lit(1_000_000)).cast("long")
    return F.concat(
        day,
        F.lit("T"),
        F.lpad(F.floor(seconds / 3600).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.floor(F.pmod(seconds, F.lit(3600)) / 60).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.pmod(seconds, F.lit(60)).cast("string"), 2, "0"),
        F.lit("Z"),
    )


def as_of_timestamp(as_of: str) -> Column:
    """A literal instant from ISO text such as ``2026-05-15T00:00:00Z``; ``ValueError`` for anything else."""
    if not re.fullmatch(_INSTANT, as_of):
        raise ValueError(f"not a timestamp of the form 2026-05-15T00:00:00Z: {as_of!r}")
    datetime.fromisoformat(as_of[:19])  # an impossible date is a ValueError too
    return parse_timestamp(F.lit(as_of))

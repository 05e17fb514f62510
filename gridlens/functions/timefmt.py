"""Date and time expressions.

Everything here works on ``TIMESTAMP_NTZ`` wall-clock values and explicit zone
names, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlens.functions.columns import as_col
from gridlens.functions.text import strip_ws

# Text layout of interval timestamps in meter files.
READ_TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# Local zone meter files are assumed to be in when the UTC start is missing.
DEFAULT_READ_ZONE = "America/New_York"
# Date layouts accepted on partner sign-ups: ISO and US month/day/year.
SIGNUP_DATE_FORMATS = ["yyyy-MM-dd", "M/d/yyyy"]

_OFFSET_SUFFIX = r"(Z|[+-]\d{2}:?\d{2})$"


def parse_read_ts(c) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to ``TIMESTAMP_NTZ``; anything else is NULL."""
    x = as_col(c)
    return F.when(x.rlike(READ_TS_PATTERN), x.try_cast("timestamp_ntz"))


def parse_date_any(c, formats=None) -> Column:
    """Trim, then parse with the first matching date layout; blank or junk is NULL."""
    x = strip_ws(c)
    fmts = formats or SIGNUP_DATE_FORMATS
    return F.coalesce(*[F.try_to_date(x, f) for f in fmts])


def parse_iso_date(c) -> Column:
    """Parse exactly ``yyyy-MM-dd`` text to a date; anything else is NULL."""
    return F.try_to_date(as_col(c), "yyyy-MM-dd")


def utc_date(c) -> Column:
    """The UTC calendar date of a date or timestamp text.

    Text ending in an offset (``-05:00``, ``+0100`` or ``Z``) is moved to UTC
    first; text without one is taken as UTC already, so a bare date is that
    date. Unparseable text is NULL.
    """
    return F.to_date(utc_timestamp(c))


def utc_timestamp(c) -> Column:
    """UTC wall-clock ``TIMESTAMP_NTZ`` of a date or timestamp text (see :func:`utc_date`)."""
    x = strip_ws(c)
    offset = F.regexp_extract(x, _OFFSET_SUFFIX, 1)
    local_text = F.regexp_replace(x, _OFFSET_SUFFIX, "")
    local = local_text.try_cast("timestamp_ntz")
    zone = F.when(offset == "Z", F.lit("UTC")).otherwise(offset)
    return F.when(offset == "", local).otherwise(F.convert_timezone(zone, F.lit("UTC"), local))


def local_to_utc(local_ts, zone=DEFAULT_READ_ZONE) -> Column:
    """Convert a local wall-clock time to UTC, or NULL when the local time is not unique.

    Spark resolves a skipped spring time and a repeated autumn time silently.
    The result ``u`` is kept only when it maps back to the input and ``u`` one
    hour later or earlier does not, which rules out both cases.
    """
    local = as_col(local_ts)
    z = F.lit(zone) if isinstance(zone, str) else zone
    utc = F.lit("UTC")
    u = F.convert_timezone(z, utc, local)
    hour = F.expr("INTERVAL 1 HOUR")
    back = F.convert_timezone(utc, z, u)
    later = F.convert_timezone(utc, z, u + hour)
    earlier = F.convert_timezone(utc, z, u - hour)
    unique = (back == local) & (later != local) & (earlier != local)
    return F.when(unique, u)


def format_read_ts(c) -> Column:
    """Format a ``TIMESTAMP_NTZ`` as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(as_col(c), "yyyy-MM-dd HH:mm:ss")


def epoch_seconds_to_utc(c) -> Column:
    """Epoch seconds to a UTC wall-clock ``TIMESTAMP_NTZ`` without touching the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", as_col(c), epoch)


def slot_of(c) -> Column:
    """The ``HH:mm`` time of day of a timestamp, the key of a 15-minute slot."""
    return F.date_format(as_col(c), "HH:mm")


def week_monday(c) -> Column:
    """The Monday on or before a date."""
    return F.trunc(as_col(c), "week")


def monday_week_label(c) -> Column:
    """``YYYY-Www`` where ``ww`` counts Mondays of the year; days before the first Monday are week 00.

    Week number = floor((day_of_year + 6 - weekday) / 7) with Monday as weekday 0.
    """
    d = as_col(c)
    week = F.floor((F.dayofyear(d) + F.lit(6) - F.weekday(d)) / F.lit(7)).cast("int")
    return F.concat(F.year(d).cast("string"), F.lit("-W"), F.lpad(week.cast("string"), 2, "0"))

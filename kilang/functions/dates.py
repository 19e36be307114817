"""Date and timestamp parsing and period labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Birth-date forms accepted by the customer view, tried in this order:
# (whole-string pattern with a four-digit year, Spark datetime pattern).
DOB_FORMS = (
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
)

# Placeholder birth date entered when the real one is unknown.
DOB_PLACEHOLDER = "1900-01-01"

# Event-time text accepted by the address loader: a date, optionally followed by a time
# after a space or 'T' with optional seconds and fraction, optionally followed by a zone
# offset, which is ignored so that the wall-clock time is kept. Months, days and hours have two digits.
_EVENT_TIME = (
    r"^(\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?)"
    r"(?:Z|[+-]\d{2}(?::?\d{2})?)?$"
)

GRAINS = {"month": "yyyy-MM", "year": "yyyy", "day": "yyyy-MM-dd"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_form(text: Column, regex: str, pattern: str) -> Column:
    """Date from text that matches the whole-string regex and is a real calendar date, else null."""
    return F.when(text.rlike(regex), F.try_to_date(text, pattern))


def parse_dob(c: Column | str) -> Column:
    """Birth date: first whole-string match of the accepted forms after trimming spaces.

    A first-form match equal to the placeholder 1900-01-01 gives null; the same day written
    in one of the other forms stays a date.
    """
    text = F.trim(_col(c))
    first_regex, first_pattern = DOB_FORMS[0]
    first = parse_form(text, first_regex, first_pattern)
    branches = F.when(first.isNotNull(), F.nullif(first, F.lit(DOB_PLACEHOLDER).cast("date")))
    for regex, pattern in DOB_FORMS[1:]:
        parsed = parse_form(text, regex, pattern)
        branches = branches.when(parsed.isNotNull(), parsed)
    return branches


def dob_is_placeholder(c: Column | str) -> Column:
    """True when the first birth-date form reads the placeholder day."""
    text = F.trim(_col(c))
    regex, pattern = DOB_FORMS[0]
    return F.coalesce(parse_form(text, regex, pattern) == F.lit(DOB_PLACEHOLDER).cast("date"), F.lit(False))


def round_to_millis(ts: Column) -> Column:
    """Round a TIMESTAMP_NTZ half up to the millisecond, staying in wall-clock time."""
    micros = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
    return F.timestamp_add("MICROSECOND", F.lit(500) - F.pmod(micros + 500, F.lit(1000)), ts)


def to_event_time(c: Column | str) -> Column:
    """Timestamp text to TIMESTAMP_NTZ rounded to the millisecond; anything unreadable is null."""
    text = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    body = F.regexp_extract(text, _EVENT_TIME, 1)
    parsed = F.when(text.rlike(_EVENT_TIME), body.try_cast("timestamp_ntz"))
    return round_to_millis(parsed)


def period(c: Column | str, grain: str = "month") -> Column:
    """Period label of a date: 'yyyy-MM', 'yyyy' or 'yyyy-MM-dd'; null stays null."""
    return F.date_format(_col(c), GRAINS[grain])

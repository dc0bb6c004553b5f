"""ISO dates and day numbers.

Stored datasets count days from 1970-01-01 in a 16-bit integer, so only
1880-04-14 (day -32768) to 2059-09-18 (day 32767) can be stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MIN_SHORT_DAY = -32768
MAX_SHORT_DAY = 32767
# Day number of 1900-01-01, the coverage start of data that has no start dates.
FIXED_COVERAGE_START = -25567


def real_date(text: Column) -> Column:
    """The date written as ``YYYY-MM-DD``, or null unless it is a real calendar date.

    The pattern fixes the shape; the cast then rejects impossible days such as
    2019-02-30 without a formatter, which keeps the check cheap.
    """
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def is_real_date(text: Column) -> Column:
    """True when ``text`` is exactly a real calendar date ``YYYY-MM-DD``; false otherwise."""
    return F.coalesce(real_date(text).isNotNull(), F.lit(False))


def epoch_days(text: Column) -> Column:
    """Days since 1970-01-01 of the date in the first ten characters.

    Anything after the date (a time or an offset) is ignored rather than converted.
    Null when the first ten characters are not a real date.
    """
    return F.unix_date(real_date(F.substring(text, 1, 10)))


def strict_epoch_days(text: Column) -> Column:
    """Days since 1970-01-01 when the whole text is a real date, else null."""
    return F.unix_date(real_date(text))


def utc_month(moment: Column) -> Column:
    """Calendar month ``YYYY-MM`` of a timestamp in UTC, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))
    return F.date_format(day, "yyyy-MM")

"""Calendar arithmetic in whole months and years."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    explode,
    floor,
    greatest,
    least,
    lit,
    month,
    sequence,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400


def month_number(date: Column | str) -> Column:
    """Return the months since January of year 0, for subtracting and comparing months."""
    return F.year(date) * 12 + month(date) - 1


def months_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of calendar months from ``start`` to ``end``, ignoring the day."""
    return month_number(end) - month_number(start)


def months_in_year(start: Column | str, end: Column | str, year: Column) -> Column:
    """Count the months of ``year`` that fall in the half-open month range ``[start, end)``."""
    overlap_start = greatest(month_number(start), year * 12)
    overlap_end = least(month_number(end), year * 12 + 12)
    return greatest(overlap_end - overlap_start, lit(0))


def explode_range(first: Column, last: Column) -> Column:
    """Generate one row per integer in ``[first, last]``, or no rows if ``last < first``.

    An unguarded ``sequence`` would produce a descending range in that case.
    """
    return explode(when(first <= last, sequence(first, last)))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )

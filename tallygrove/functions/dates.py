"""Date parsing (month/day/two-digit year and ISO formats) and date arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    datediff,
    lit,
    replace,
    substring,
    substring_index,
    trunc,
    when,
)

SECONDS_PER_DAY = 86_400
# As in POSIX, two-digit years at or above the pivot map to the 1900s and those below it to the 2000s.
TWO_DIGIT_YEAR_PIVOT = "69"


def parse_short_date(text: Column) -> Column:
    """Parse a date like ``3/7/18`` or ``03/07/18``, returning null for other formats and invalid dates.

    The string is rearranged to year-month-day and cast, because Spark's ``yy`` pattern maps every year to
    the 2000s and its strictness depends on the session's parser policy.
    """
    year = substring(text, -2, 2)
    century = when(year >= TWO_DIGIT_YEAR_PIVOT, "19").otherwise("20")
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    parsed_date = concat(century, year, lit("-"), month_and_day).try_cast("date")
    return when(text.rlike(r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"), parsed_date)


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date, returning null for anything else."""
    return when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed seconds from ``start`` to ``end`` as a long, since 69 years or more overflows 32 bits."""
    return datediff(end, start).cast("long") * SECONDS_PER_DAY


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")

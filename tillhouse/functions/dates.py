"""Date parsing and calendar expressions, all independent of the session time zone."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, make_date, substring, trunc, when

# Stricter than Spark's cast, which also accepts whitespace, a time of day, a bare year and year 0.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_date(text: Column) -> Column:
    """Parse a `yyyy-M-d` string, with or without zero padding. Return null if it is invalid."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def month_start(date_col: str) -> Column:
    """Truncate a date column to the first day of the month."""
    return trunc(date_col, "month")


def format_month(date_col: str) -> Column:
    """Format a date column as `yyyy-MM`."""
    return substring(col(date_col).cast("string"), 1, 7)


def to_month_index(date_col: str | Column) -> Column:
    """Convert a date to months since January of year 0, so differences count calendar months."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def from_month_index(month_index: Column) -> Column:
    """Convert a `to_month_index` result to the first day of that month."""
    return make_date(floor(month_index / 12).cast("int"), month_index % 12 + 1, lit(1))


def in_month(date_col: str, year: int, month: int) -> Column:
    """Check whether a date falls in the given month, using a range predicate to allow pruning."""
    last_day = calendar.monthrange(year, month)[1]
    return col(date_col).between(date(year, month, 1), date(year, month, last_day))

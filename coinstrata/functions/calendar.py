"""Calendar attributes of a date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SATURDAY = 5


def date_id(date: Column) -> Column:
    """Return the date dimension key as a yyyyMMdd integer."""
    return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)


def is_weekend(date: Column) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(date) >= _SATURDAY


def week_start(date: Column) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date, "week")


def calendar_attributes(date: Column) -> dict[str, Column]:
    """Return the date dimension's column expressions, keyed by name.

    The week is the ISO week while the year is the calendar year, so 2024-12-30 is in week 1 of
    2024. Days of the week run from 1 (Sunday) to 7 (Saturday). Day and month names are in English.
    """
    return {
        "date_id": date_id(date),
        "year": F.year(date),
        "quarter": F.quarter(date),
        "month": F.month(date),
        "month_name": F.date_format(date, "MMMM"),
        "week_of_year": F.weekofyear(date),
        "day_of_week": F.dayofweek(date),
        "day_name": F.date_format(date, "EEEE"),
        "is_weekend": is_weekend(date),
    }

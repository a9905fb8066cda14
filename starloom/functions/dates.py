"""Date and timestamp expressions that are independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_literal(date: dt.date | None) -> Column:
    """Build a date literal. Unlike lit, this supports the placeholder years before 1000 that source systems use."""
    return F.lit(date and date.isoformat()).cast("date")


def timestamp_literal(moment: dt.date) -> Column:
    """Build a timestamp_ntz literal from a datetime, or from a date at midnight."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def instant_as_utc(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a timestamp_ntz in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), timestamp_literal(dt.date(1970, 1, 1))
    )


def calendar_parts(moment: Column | str, prefix: str) -> dict[str, Column]:
    """Return prefixed columns for the calendar year, month, day and ISO week.

    Around New Year the ISO week can belong to the adjacent year, so year and week don't uniquely identify a week.
    Use week_start for that.
    """
    return {
        f"{prefix}_year": F.year(moment),
        f"{prefix}_month": F.month(moment),
        f"{prefix}_day": F.dayofmonth(moment),
        f"{prefix}_week": F.weekofyear(moment),
    }


def day_of(moment: Column | str) -> Column:
    return (F.col(moment) if isinstance(moment, str) else moment).cast("date")


def month_start(moment: Column | str) -> Column:
    return F.trunc(day_of(moment), "month")


def week_start(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(day_of(moment), "week")


def iso_week_year(moment: Column | str) -> Column:
    """Return the ISO week-numbering year, which is the calendar year of the week's Thursday."""
    return F.year(F.date_add(week_start(moment), 3))


def days_until(moment: Column | str, end_date: dt.date) -> Column:
    """Return the number of calendar days until end_date, negative for values after that date."""
    return F.datediff(F.lit(end_date), day_of(moment))


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months between two dates, or 0 if they are in the same month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)

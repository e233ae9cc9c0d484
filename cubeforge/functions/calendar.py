"""Calendar attributes derived from a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def semester_of(date: Column | str) -> Column:
    """1 for January to June, 2 for July to December."""
    return F.when(F.month(_c(date)) <= 6, F.lit(1)).otherwise(F.lit(2)).cast("int")


def quarter_of(date: Column | str) -> Column:
    return F.quarter(_c(date)).cast("int")


def iso_day_of_week(date: Column | str) -> Column:
    """ISO day of the week: 1 = Monday ... 7 = Sunday."""
    return (F.weekday(_c(date)) + 1).cast("int")


def date_key_of(date: Column | str) -> Column:
    """The integer ``yyyymmdd`` of a date."""
    d = _c(date)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")

"""Time members: previous period, latest period with data, the current flag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_member(cells: DataFrame, order_by: Sequence[str], value: str, alias: str,
                    by: Sequence[str] = ()) -> DataFrame:
    """Add ``alias``: the ``value`` of the preceding member in ``order_by`` order.

    "Previous" means the previous member of the level, not the previous one
    with data, so ``cells`` must hold every member (a dense axis).  Semesters
    cross year boundaries when ordered by (year, semester).  The first member
    gets NULL.  With ``by`` the sequence restarts per group; without it the
    window runs over one member axis, whose size is that of the dimension
    level, not of the fact.
    """
    window = Window.partitionBy(*by).orderBy(*order_by) if by else Window.orderBy(*order_by)
    return cells.withColumn(alias, F.lag(value).over(window))


def latest_with_value(cells: DataFrame, date_col: str, value_col: str,
                      by: Sequence[str] = ()) -> DataFrame:
    """Per group, the latest ``date_col`` whose ``value_col`` is not NULL and
    that value.  One aggregation with map-side combine; a group with no value
    has no row."""
    pick = F.max_by(F.struct(F.col(date_col).alias("d"), F.col(value_col).alias("v")), F.col(date_col))
    out = cells.where(F.col(value_col).isNotNull()).groupBy(*by).agg(pick.alias("_latest"))
    return out.select(*by, F.col("_latest.d").alias(date_col), F.col("_latest.v").alias(value_col))


def combine_latest(states: DataFrame, date_col: str, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """The latest date with a value and the sum on it, per group, from rows that are
    such pairs themselves: single lines, or latest values of finer groups.

    A finer group whose last date is earlier has nothing on the later one, so the
    result is that of the lines, however they were combined before.
    """
    kept = states.where(F.col(value_col).isNotNull())
    return latest_with_value(kept.groupBy(*by, date_col).agg(F.sum(value_col).alias(value_col)), date_col, value_col, by)


def flag_single_date(dates: DataFrame, date_col: str, chosen: Column) -> Column:
    """1 where ``date_col`` equals the scalar ``chosen`` date, else 0."""
    return F.when(F.col(date_col) == chosen, F.lit(1)).otherwise(F.lit(0)).cast("int")

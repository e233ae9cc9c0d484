"""Member sets of a level: listed sets, tails, items and ordinals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def member_set(spark: SparkSession, level: str, values: Sequence, dtype: T.DataType = T.IntegerType()) -> DataFrame:
    """A listed set of members, ``{a, b, c}``, keeping the listed order as
    ``list_position`` (1-based).  The list is the caller's parameter."""
    schema = T.StructType([
        T.StructField("list_position", T.IntegerType(), False),
        T.StructField(level, dtype, True),
    ])
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], schema)


def tail(df: DataFrame, order_by: Sequence[Column], n: int = 1) -> DataFrame:
    """The last ``n`` rows in ``order_by`` order, returned in ascending order.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps ``n`` rows.
    """
    descending = [c.desc() for c in order_by]
    return df.orderBy(*descending).limit(n).orderBy(*order_by)


def item(df: DataFrame, order_by: Sequence[Column], index: int) -> DataFrame:
    """The member at 0-based ``index`` of an ordered set, as one row (none if
    the set is shorter)."""
    return df.orderBy(*order_by).offset(index).limit(1)

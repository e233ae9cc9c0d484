"""Constraint checks run before a table is written.

Parquet keeps no constraints (a non-nullable column reads back as nullable),
so the checks are queries that list the rows a constraint would reject.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: Sequence[str], count_column: str = "occurrences") -> DataFrame:
    """Key values that stop ``key`` from being a primary key: values on more
    than one row, and the NULL key if any row has one.  One aggregation with
    map-side combine, so a hot key costs one row per task."""
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).cast("bigint").alias(count_column))
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    return counted.where((F.col(count_column) > 1) | any_null)


def not_null_violations(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column, how many rows a NOT NULL constraint would reject (zero
    included).  One pass over the table; an empty string is not NULL."""
    columns = list(columns) if columns is not None else df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "violations")


def value_misfits(df: DataFrame, key: str, types: Mapping[str, tuple[str, Column]]) -> DataFrame:
    """Values that do not fit the declared types of their columns.

    ``types`` gives, by column, the type's name and the condition under which a
    value fits.  One row per misfit: ``key``, ``column_name``, ``declared_type``
    and ``value`` as text.  NULL fits.
    """
    found = [
        F.when(~fits, F.struct(
            F.lit(column).alias("column_name"), F.lit(name).alias("declared_type"),
            F.col(column).cast("string").alias("value"),
        ))
        for column, (name, fits) in types.items()
    ]
    return df.select(key, F.explode(F.array_compact(F.array(*found))).alias("_found")).select(key, "_found.*")


def type_violations(df: DataFrame, column: str, dtype: str) -> DataFrame:
    """Rows whose ``column`` is NULL or does not convert to ``dtype``: those an
    ``ALTER COLUMN ... <dtype> NOT NULL`` would reject."""
    return df.where(F.col(column).try_cast(dtype).isNull())

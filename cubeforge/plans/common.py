"""Loading helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cubeforge.operators.clean import KEPT_COLUMNS, clean_order_lines
from cubeforge.sources.tables import load_table


def clean_lines(spark: SparkSession, folder: str, kept: Sequence[str] = KEPT_COLUMNS) -> DataFrame:
    """The clean sales fact over the raw order lines of ``folder`` (lazy), with those
    of its ``KEPT_COLUMNS`` that the job needs."""
    return clean_order_lines(load_table(spark, folder, "order_lines"), kept=kept)


def calendar(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "calendar_days")


def calendar_years(spark: SparkSession, folder: str) -> DataFrame:
    """The year members of the date dimension."""
    return calendar(spark, folder).select("calendar_year").distinct()


def calendar_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The date members of the date dimension."""
    return calendar(spark, folder).select("full_date")

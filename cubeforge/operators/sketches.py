"""Distinct counts that combine.

A sketch keeps a bounded sample of hashed keys.  Stored per partition, sketches answer
for any union of partitions, and for what two of them have in common, without the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LG_CAPACITY = 14


def sketch_capacity() -> int:
    """Distinct keys up to which a sketch counts exactly."""
    return 1 << LG_CAPACITY


def relative_error() -> float:
    """Standard error of a larger count, as a share of it.  That of an intersection is
    this share of the union."""
    return (sketch_capacity() - 1) ** -0.5


def sketch_keys(rows: DataFrame, partition_by: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Per partition, a theta sketch of each of ``keys`` under the key's name.  NULL is no key.

    Tasks sketch their own rows first, so a partition of any size shuffles one sketch
    per task.
    """
    return rows.groupBy(*partition_by).agg(*[F.theta_sketch_agg(key, LG_CAPACITY).alias(key) for key in keys])

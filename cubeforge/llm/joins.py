"""Joins with one side that is usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeforge.session import cut_lineage

_FEW = 200_000


def broadcast_few(rows: DataFrame, most: int = _FEW) -> DataFrame:
    """``rows``, computed once, to be sent to every task if there are at most
    ``most`` of them.  Then a key that most rows of the other side share stays spread
    over its tasks; with more rows Spark shuffles both sides and splits such a key.
    Meant for narrow rows."""
    rows = cut_lineage(rows)
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows

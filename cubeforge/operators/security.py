"""Role-based views of the cube.

Roles deny by default.  Dimension security hides whole members and their
facts before anything is aggregated, so totals cover visible members only.
Cell security keeps the grid's shape and masks the values a role may not see
after aggregation.  These functions shape query output; they do not protect
the underlying files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeforge.functions.text import fold_key


def role_grants_of(grants: DataFrame, role: str, kind: str) -> DataFrame:
    """The grants of one role and kind; names match trimmed and case-folded."""
    return grants.where(
        (fold_key("role_name") == role.strip().lower()) & (fold_key("grant_kind") == kind.strip().lower())
    )


def visible_members(grants: DataFrame, role: str, level: str = "order_year") -> DataFrame:
    """Members of ``level`` that ``role`` may see; repeated grants count once."""
    return role_grants_of(grants, role, "member").select(level).where(F.col(level).isNotNull()).distinct()


def restrict_members(df: DataFrame, visible: DataFrame, level: str) -> DataFrame:
    """Rows of ``df`` (facts or members) whose ``level`` is visible.

    A left semi join; the grant set is tiny and Spark broadcasts it.
    """
    return df.join(visible, level, "left_semi")


def mask_cells(cells: DataFrame, grants: DataFrame, role: str, values: Sequence[str],
               row_level: str = "order_year", column_level: str = "ship_year") -> DataFrame:
    """Mask the ``values`` of cells no cell grant of ``role`` covers.

    A grant covers its (row, column) cell, or every column of its row,
    the NULL column included, when its column member is NULL.  Adds
    ``is_masked``.
    """
    cell_grants = role_grants_of(grants, role, "cell")
    exact = (
        cell_grants.where(F.col(column_level).isNotNull())
        .select(F.col(row_level).alias("_g_row"), F.col(column_level).alias("_g_col"))
        .distinct()
        .withColumn("_exact", F.lit(True))
    )
    whole_row = (
        cell_grants.where(F.col(column_level).isNull())
        .select(F.col(row_level).alias("_w_row"))
        .distinct()
        .withColumn("_whole", F.lit(True))
    )
    joined = cells.join(
        exact, (F.col(row_level) == F.col("_g_row")) & (F.col(column_level) == F.col("_g_col")), "left"
    ).join(whole_row, F.col(row_level) == F.col("_w_row"), "left")
    masked = ~(F.coalesce(F.col("_exact"), F.lit(False)) | F.coalesce(F.col("_whole"), F.lit(False)))
    out = joined.withColumn("is_masked", masked)
    for v in values:
        out = out.withColumn(v, F.when(F.col("is_masked"), F.lit(None)).otherwise(F.col(v)))
    return out.drop("_g_row", "_g_col", "_exact", "_w_row", "_whole")

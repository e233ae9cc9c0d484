"""The type-2 product history: current versions and sales per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeforge.functions.text import fold_key
from cubeforge.operators.cube import line_measures, readd_measures

_VERSION_COLUMNS = ["product_key", "product_name", "subcategory", "category", "list_price"]


def current_versions(products: DataFrame) -> DataFrame:
    """One row per ``product_code`` with its current version.

    The current version is the one open version (NULL ``valid_to``); when
    there are several open versions or none, the one with the latest
    ``valid_from``, then the greatest ``product_key``.  One aggregation per
    code with map-side combine.
    """
    row = F.struct(*[F.col(c) for c in _VERSION_COLUMNS])
    open_first = F.struct(F.col("valid_to").isNull(), F.col("valid_from"), F.col("product_key"))
    latest = F.struct(F.col("valid_from"), F.col("product_key"))
    grouped = products.groupBy("product_code").agg(
        F.count_if(F.col("valid_to").isNull()).alias("_open"),
        F.max_by(row, open_first).alias("_open_pick"),
        F.max_by(row, latest).alias("_latest_pick"),
        F.count(F.lit(1)).alias("versions"),
    )
    pick = F.when(F.col("_open") == 1, F.col("_open_pick")).otherwise(F.col("_latest_pick"))
    return grouped.select(
        "product_code",
        pick.product_key.alias("product_key"),
        pick.product_name.alias("product_name"),
        pick.subcategory.alias("subcategory"),
        fold_key(pick.category).alias("category"),
        pick.list_price.alias("list_price"),
        F.col("versions").cast("bigint").alias("versions"),
    )


def sales_by_product_code(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Stored measures per product across all its versions, with the current
    version's category.

    Lines are summed per ``product_key`` first, so a product on a tenth of all
    lines reaches the join as one row per task; lines with an unknown
    ``product_key`` are left out by the inner join.
    """
    partial = clean.groupBy("product_key").agg(*line_measures())
    per_code = (
        partial.join(products.select("product_key", "product_code"), "product_key", "inner")
        .groupBy("product_code")
        .agg(*readd_measures())
    )
    current = current_versions(products).select("product_code", "category")
    return per_code.join(current, "product_code", "left").select(
        "product_code", "category", "internet_sales", "reseller_sales", "order_quantity", "line_count"
    )

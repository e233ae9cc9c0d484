"""The sales cube: its fact, its measures and the cells of an axis.

Conventions shared by every cube query:

* Empty is NULL, not zero.  A measure over no non-NULL amount is NULL; a sum
  of zero is a value.
* Axes come from dimensions.  A member without facts stays, with NULL in every
  measure, unless the query asks for non-empty cells only.
* Facts without a dimension row group under a NULL member, which appears only
  when it has facts, so totals agree across axes.  Cells are attached to
  members with null-safe equality.

Plan shape: the fact is aggregated on its foreign keys *before* any dimension
is joined (all stored measures are sums or counts, so partial sums re-add
exactly).  The join then sees one row per key instead of one per line, and a
product sold on a tenth of all lines is a single row by the time it meets the
product dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubeforge.functions.text import fold_key

MONEY_SUM = T.DecimalType(28, 2)
INTERNET = "Internet Sales"
RESELLER = "Reseller Sales"

# Stored measures of the sales cube, as (name, kind).  All re-add exactly.
STORED_MEASURES = [
    ("internet_sales", "sum"),
    ("reseller_sales", "sum"),
    ("order_quantity", "sum"),
    ("line_count", "count"),
]


def line_measures(measures: Sequence[str] | None = None) -> list[Column]:
    """Aggregates of the stored measures over clean lines."""
    exprs = {
        "internet_sales": F.sum(F.when(F.col("measure_group") == INTERNET, F.col("sales_amount"))).cast(MONEY_SUM),
        "reseller_sales": F.sum(F.when(F.col("measure_group") == RESELLER, F.col("sales_amount"))).cast(MONEY_SUM),
        "order_quantity": F.sum("order_quantity").cast("bigint"),
        "line_count": F.count(F.lit(1)).cast("bigint"),
    }
    names = list(measures) if measures is not None else [m for m, _ in STORED_MEASURES]
    return [exprs[m].alias(m) for m in names]


def readd_measures(measures: Sequence[str] | None = None) -> list[Column]:
    """Aggregates that combine partial results of :func:`line_measures`."""
    names = list(measures) if measures is not None else [m for m, _ in STORED_MEASURES]
    out = []
    for m in names:
        if m in ("internet_sales", "reseller_sales", "sales_amount"):
            out.append(F.sum(m).cast(MONEY_SUM).alias(m))
        else:
            out.append(F.sum(m).cast("bigint").alias(m))
    return out


def product_categories(products: DataFrame) -> DataFrame:
    """``product_key`` to its category, trimmed and lower-cased."""
    return products.select("product_key", fold_key("category").alias("category"))


def category_members(products: DataFrame) -> DataFrame:
    """The non-NULL category members of the product dimension."""
    return (
        products.select(fold_key("category").alias("category"))
        .where(F.col("category").isNotNull())
        .distinct()
    )


def with_null_member(members: DataFrame, cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the NULL member of a level when some cell falls under it."""
    unknown = cells.where(F.col(keys[0]).isNull()).select(*keys).distinct()
    return members.unionByName(unknown).distinct()


def attach_cells(members: DataFrame, cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every member row with its cell values; NULL where the member is empty.

    Keys are matched null-safely, so the NULL member finds its cells.
    """
    keys = list(keys)
    renamed = cells.select(
        *[F.col(k).alias(f"_cell_{k}") for k in keys],
        *[c for c in cells.columns if c not in keys],
    )
    condition = [F.col(k).eqNullSafe(F.col(f"_cell_{k}")) for k in keys] or F.lit(True)  # without keys: one cell
    joined = members.join(renamed, condition, "left")
    return joined.drop(*[f"_cell_{k}" for k in keys])


def cross_members(left: DataFrame, members: DataFrame) -> DataFrame:
    """Pair every member of one level with every member of another.

    Lays out dense grids (category by year, employee by year).  The grid itself is
    the answer's size, so both sides must be dimension levels, never facts.
    """
    return left.crossJoin(members)


def lines_by_category(clean: DataFrame, products: DataFrame, keys: Sequence[str] = (),
                      measures: Sequence[str] | None = None) -> DataFrame:
    """Stored measures per (category, *keys) from clean lines.

    Lines are first summed per ``(product_key, *keys)``; only those partial
    sums are joined to the product dimension and re-added per category.  Lines
    whose product is unknown, or whose category is NULL, fall under the NULL
    category.
    """
    keys = list(keys)
    partial = clean.groupBy("product_key", *keys).agg(*line_measures(measures))
    joined = partial.join(product_categories(products), "product_key", "left")
    return joined.groupBy("category", *keys).agg(*readd_measures(measures))


def sales_cube_fact(clean: DataFrame, products: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per clean line with the attributes and measures of the cube,
    plus the clean columns named in ``extra``.

    Lines are never dropped for a missing dimension row: the product join is
    a left join and an unknown product gets a NULL category.
    """
    return clean.join(product_categories(products), "product_key", "left").select(
        "sales_order_number",
        "line_number",
        "measure_group",
        "order_date",
        "order_year",
        "order_semester",
        F.year("ship_date").alias("ship_year"),
        "product_key",
        "category",
        "employee_key",
        "order_quantity",
        F.when(F.col("measure_group") == INTERNET, F.col("sales_amount")).alias("internet_sales"),
        F.when(F.col("measure_group") == RESELLER, F.col("sales_amount")).alias("reseller_sales"),
        *extra,
    )

"""Jobs over the employee tree: reachability, closure, level columns and
level-2 rollups of reseller sales.

The employee list is a parent-child table.  Roots have a NULL parent or
point to themselves; employees whose chain never reaches a root are reported
by :func:`employee_hierarchy_check` and left out everywhere else, as are the
sales lines of such employees and of employee keys that do not exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeforge.functions.text import fold_key, strip_blanks
from cubeforge.operators.branches import branch_ranges, branch_totals
from cubeforge.operators.clean import write_clustered
from cubeforge.operators.cube import MONEY_SUM, RESELLER, attach_cells, cross_members
from cubeforge.operators.hierarchy import (
    classify_unreached,
    closure,
    flatten_levels,
    rollup_to_level,
    walk_from_roots,
)
from cubeforge.plans.common import calendar_years, clean_lines
from cubeforge.session import cut_lineage, new_output_dir
from cubeforge.sources.tables import load_table

FLAT_DEPTH = 16
BRANCH_HEAD = 5
ROLLUP_MEASURES = [("reseller_sales", MONEY_SUM), ("order_quantity", "bigint"), ("line_count", "bigint")]


def _employees(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "employees")


def reached_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Reached employees with ``level`` and ``path`` (root first), materialised."""
    walked = walk_from_roots(_employees(spark, folder), "employee_key", "parent_employee_key")
    return cut_lineage(walked)


def employee_hierarchy_check(spark: SparkSession, folder: str) -> DataFrame:
    """Employees no root reaches, with the reason ('orphan' or 'cycle') and,
    for orphans, the parent key that no employee has."""
    employees = _employees(spark, folder)
    return classify_unreached(employees, reached_employees(spark, folder), "employee_key", "parent_employee_key")


def employee_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Every reached employee with each ancestor (itself at distance 0) and
    its own level."""
    return closure(reached_employees(spark, folder), "employee_key")


def employee_levels_flat(spark: SparkSession, folder: str, depth: int = FLAT_DEPTH) -> DataFrame:
    """One row per reached employee with its level and the keys of its
    chain, root first, in ``level_01`` ... ``level_16``."""
    return flatten_levels(reached_employees(spark, folder), "employee_key", depth)


def _top_two_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Every reached employee, however deep, with its ancestors on levels 1 and 2."""
    top = [F.get("path", F.lit(i)).alias(name) for i, name in enumerate(("level_01", "level_02"))]
    return reached_employees(spark, folder).select("employee_key", "level", *top)


def employee_level2_members(spark: SparkSession, folder: str) -> DataFrame:
    """Level-2 employees with their root, trimmed name and subtree size
    (reached employees below them, themselves included)."""
    flat = _top_two_levels(spark, folder)
    sizes = flat.where(F.col("level_02").isNotNull()).groupBy(F.col("level_02").alias("employee_key")).agg(
        F.count(F.lit(1)).cast("bigint").alias("subtree_size")
    )
    level2 = flat.where(F.col("level") == 2).select("employee_key", F.col("level_01").alias("root_key"))
    names = _employees(spark, folder).select("employee_key", strip_blanks("full_name").alias("full_name"))
    return level2.join(names, "employee_key").join(sizes, "employee_key").select(
        "employee_key", "root_key", "full_name", "subtree_size"
    )


def _reseller_by_employee(spark: SparkSession, folder: str, *keys: str) -> DataFrame:
    """Reseller measures summed per employee (and ``keys``) before any join,
    so a busy sales rep is one row per task by the time it meets the tree."""
    lines = clean_lines(spark, folder).where(F.col("measure_group") == RESELLER)
    return lines.groupBy("employee_key", *keys).agg(
        F.sum("sales_amount").cast(MONEY_SUM).alias("reseller_sales"),
        F.sum("order_quantity").cast("bigint").alias("order_quantity"),
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
    )


def _level2_members(reached: DataFrame) -> DataFrame:
    return reached.where(F.col("level") == 2).select("employee_key")


def level2_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Reseller measures of each level-2 employee over itself and all its
    descendants, from the parent-child closure."""
    reached = reached_employees(spark, folder)
    ancestors = closure(reached, "employee_key").where(F.col("level") - F.col("distance") == 2).select(
        "employee_key", "ancestor_key"
    )
    per_node = _reseller_by_employee(spark, folder)
    totals = per_node.join(ancestors, "employee_key").groupBy(F.col("ancestor_key").alias("employee_key")).agg(
        *[F.sum(m).cast(t).alias(m) for m, t in ROLLUP_MEASURES]
    )
    return attach_cells(_level2_members(reached), totals, ["employee_key"])


def employee_subtree_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Reseller measures of every reached employee over its whole subtree
    (itself and all descendants), with its level: the rollup to every
    ancestor at once, as differences of running totals."""
    return branch_totals(
        reached_employees(spark, folder), "employee_key", _reseller_by_employee(spark, folder), ROLLUP_MEASURES
    )


def employee_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Every reached employee numbered so that its branch is one range: the employees
    from its ``place`` to its ``last_place``.  Stored with the fact, the numbers turn
    "everyone below" into a filter on one column."""
    return branch_ranges(reached_employees(spark, folder), "employee_key")


def branch_month_sales(spark: SparkSession, folder: str, employee_key: int = BRANCH_HEAD) -> DataFrame:
    """Reseller sales per month of one employee's branch, read from a fact that carries
    each line's place in the tree and is clustered by it, so that a branch is a range
    whose files alone are read."""
    branches = cut_lineage(employee_branches(spark, folder))
    out = new_output_dir(spark, "lines_by_branch")
    lines = clean_lines(spark, folder, ["employee_key", "sales_amount"]).where(F.col("measure_group") == RESELLER)
    placed = lines.join(branches.select("employee_key", "place"), "employee_key").select(
        "order_year", "order_date", "place", "sales_amount"
    )
    write_clustered(placed, out, ["order_year"], ["place"])
    head = branches.where(F.col("employee_key") == employee_key).select("place", "last_place").first()
    first, last = head or (0, 0)  # places start at 1
    stored = spark.read.schema(placed.schema).parquet(out).where(F.col("place").between(first, last))
    return stored.groupBy(F.col("order_year").alias("calendar_year"), F.month("order_date").alias("month_number")).agg(
        F.sum("sales_amount").cast(MONEY_SUM).alias("reseller_sales"), F.count(F.lit(1)).alias("line_count")
    )


def level2_members_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """The level-2 rollup as each role sees it: a grant shows an employee and
    everyone below, and only the lines of employees shown count."""
    reached = reached_employees(spark, folder)
    grants = load_table(spark, folder, "employee_grants").select(
        fold_key("role_name").alias("role_name"), F.col("employee_key").alias("ancestor_key")
    ).where("role_name is not null").distinct()
    visible = closure(reached, "employee_key").join(grants, "ancestor_key").select("role_name", "employee_key").distinct()
    level2 = reached.where("level >= 2").select("employee_key", F.get("path", F.lit(1)).alias("level2_key"))
    return (
        visible.join(level2, "employee_key").join(_reseller_by_employee(spark, folder), "employee_key", "left")
        .groupBy("role_name", F.col("level2_key").alias("employee_key"))
        .agg(F.count(F.lit(1)).alias("visible_employees"), *[F.sum(m).cast(t).alias(m) for m, t in ROLLUP_MEASURES])
    )


def level2_rollup_flattened(spark: SparkSession, folder: str) -> DataFrame:
    """The level-2 totals again, from the flattened ``level_02`` column."""
    flat = employee_levels_flat(spark, folder)
    totals = rollup_to_level(_reseller_by_employee(spark, folder), "employee_key", flat, 2, ROLLUP_MEASURES)
    members = flat.where(F.col("level_02").isNotNull()).select(F.col("level_02").alias("employee_key")).distinct()
    return attach_cells(members, totals.withColumnRenamed("level_02", "employee_key"), ["employee_key"]).select(
        "employee_key", *[m for m, _ in ROLLUP_MEASURES]
    )


def level2_sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Reseller sales of each level-2 subtree for every calendar year."""
    flat = _top_two_levels(spark, folder)
    per_node = _reseller_by_employee(spark, folder, "order_year").select(
        "employee_key", F.col("order_year").alias("calendar_year"), "reseller_sales"
    )
    totals = rollup_to_level(per_node, "employee_key", flat, 2, [("reseller_sales", MONEY_SUM)])
    members = flat.where(F.col("level") == 2).select("employee_key")
    grid = cross_members(members, calendar_years(spark, folder))
    return attach_cells(grid, totals.withColumnRenamed("level_02", "employee_key"),
                        ["employee_key", "calendar_year"]).select("employee_key", "calendar_year", "reseller_sales")

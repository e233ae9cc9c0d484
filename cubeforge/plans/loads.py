"""Jobs that load and check the sales fact and its product dimension.

``order_lines_clean`` runs the full load (schema check, clean fact written
partitioned by channel group and order year, rejected rows written to
quarantine) and returns the clean fact as stored.  The other jobs build on
the same clean-line rules, so repeats, revisions and invalid rows are
resolved identically everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeforge.operators.clean import load_order_lines, quarantine_order_lines
from cubeforge.operators.cube import MONEY_SUM, sales_cube_fact
from cubeforge.operators.merge import merge_batch
from cubeforge.operators.products import current_versions, sales_by_product_code
from cubeforge.plans.common import clean_lines
from cubeforge.session import new_output_dir
from cubeforge.sources.tables import load_table

UPSERT_FROM = "2025-01-01"
CUBE_PARTITIONS = ["measure_group", "order_year"]


def _raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "order_lines")


def order_lines_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Run the clean load into a new folder and return the stored fact."""
    out = new_output_dir(spark, "order_lines_load")
    clean, _ = load_order_lines(_raw_lines(spark, folder), f"{out}/clean", f"{out}/quarantine")
    return clean


def order_lines_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct raw rows the clean load rejects, with the reason."""
    return quarantine_order_lines(_raw_lines(spark, folder))


def order_lines_upsert(spark: SparkSession, folder: str, batch_from: str = UPSERT_FROM) -> DataFrame:
    """Load the raw lines delivered before ``batch_from``, then merge the
    later ones in as a batch; the result equals a load of everything."""
    raw = _raw_lines(spark, folder)
    before = raw.where(F.col("load_ts") < F.lit(batch_from).cast("timestamp"))
    batch = raw.where(F.col("load_ts") >= F.lit(batch_from).cast("timestamp"))
    out = new_output_dir(spark, "order_lines_upsert")
    load_order_lines(before, f"{out}/clean", f"{out}/quarantine")
    return merge_batch(f"{out}/clean", batch, f"{out}/merge", f"{out}/quarantine")


def fact_unknown_members(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines whose product or sales rep has no dimension row, per
    channel group and kind of member.

    Lines are summed per (group, key) before the anti joins, so a key on
    millions of lines reaches the join as one row per task.
    """
    clean = clean_lines(spark, folder)

    def unknown(kind: str, key: str, dimension: DataFrame) -> DataFrame:
        per_key = clean.where(F.col(key).isNotNull()).groupBy("measure_group", key).agg(
            F.count(F.lit(1)).alias("_lines"), F.sum("sales_amount").alias("_sales")
        )
        missing = per_key.join(dimension.select(key), key, "left_anti")
        return missing.groupBy("measure_group").agg(
            F.lit(kind).alias("member_kind"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
            F.sum("_lines").cast("bigint").alias("line_count"),
            F.sum("_sales").cast(MONEY_SUM).alias("sales_amount"),
        )

    products = unknown("product", "product_key", load_table(spark, folder, "products"))
    employees = unknown("employee", "employee_key", load_table(spark, folder, "employees"))
    return products.unionByName(employees)


def product_current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's current version from the type-2 history."""
    return current_versions(load_table(spark, folder, "products"))


def product_code_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per product across all its versions, with the current category."""
    return sales_by_product_code(clean_lines(spark, folder), load_table(spark, folder, "products"))


def sales_cube_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cube fact, one partition per channel group and order year,
    and return it as read back."""
    fact = sales_cube_fact(clean_lines(spark, folder), load_table(spark, folder, "products"))
    path = new_output_dir(spark, "sales_cube")
    fact.hint("rebalance", *CUBE_PARTITIONS).write.mode("overwrite").partitionBy(*CUBE_PARTITIONS).parquet(path)
    return spark.read.schema(fact.schema).parquet(path).select(*fact.columns)

"""Jobs that follow customers, baskets, restated months and product versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeforge.functions.text import fold_key
from cubeforge.operators.clean import LINE_KEY, clean_order_lines
from cubeforge.operators.cube import INTERNET, MONEY_SUM, line_measures, readd_measures
from cubeforge.operators.query import Cube, PreviousPeriod, query_cube
from cubeforge.operators.sketches import LG_CAPACITY, sketch_keys
from cubeforge.plans.common import calendar, clean_lines
from cubeforge.session import new_output_dir
from cubeforge.sources.tables import load_table

CLOSING_TIME = "2025-01-01T00:00:00Z"


def sales_cube(spark: SparkSession, folder: str, lines: DataFrame | None = None) -> Cube:
    """The cube over ``folder``; ``lines`` may be a stored clean fact
    (``read_clean_lines``), so that raw lines are not resolved again."""
    return Cube(
        clean_lines(spark, folder) if lines is None else lines, load_table(spark, folder, "products"),
        load_table(spark, folder, "employees"), calendar(spark, folder),
    )


def cube_query(spark: SparkSession, folder: str, lines: DataFrame | None = None) -> DataFrame:
    """Sales by subcategory and month beside the month before."""
    return query_cube(
        sales_cube(spark, folder, lines), ["subcategory", "calendar_year", "month_number"],
        calculated={"previous_internet_sales": PreviousPeriod("internet_sales")},
    )


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many Internet customers order again in each semester after their
    first, and for how much."""
    lines = clean_order_lines(load_table(spark, folder, "order_lines"), ["customer_key"]).where(
        (F.col("measure_group") == INTERNET) & F.col("customer_key").isNotNull()
    )
    semester = F.col("order_year") * 2 + F.col("order_semester") - 1
    orders = lines.groupBy("customer_key", semester.alias("semester"), "sales_order_number").agg(
        F.sum("sales_amount").cast(MONEY_SUM).alias("sales_amount")
    )
    first = lines.groupBy("customer_key").agg(F.min(semester).alias("cohort"))
    return orders.join(first, "customer_key").groupBy("cohort", "semester").agg(
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("sales_order_number").alias("orders"),
        F.sum("sales_amount").cast(MONEY_SUM).alias("sales_amount"),
    ).select(
        F.floor(F.col("cohort") / 2).cast("int").alias("cohort_year"),
        (F.col("cohort") % 2 + 1).cast("int").alias("cohort_semester"),
        (F.col("semester") - F.col("cohort")).cast("int").alias("semesters_since"),
        "customers", "orders", "sales_amount",
    )


def yearly_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel group and year: how many customers bought (resellers are the
    customers of their channel), how many of them had also bought the year before, and
    how many have bought in any year so far.

    Distinct counts of partitions do not add up, but sketches of their keys combine.  Each
    partition is read once, to store its sketch; the answer comes from the sketches
    alone, whose size does not depend on the data.  Counts are exact up to
    ``sketch_capacity()`` customers, and beyond it have a standard error of
    ``relative_error()`` of all customers compared.
    """
    partition = ["measure_group", "order_year"]
    buyer = F.when(F.col("measure_group") == INTERNET, F.col("customer_key")).otherwise(F.col("reseller_key"))
    lines = clean_order_lines(load_table(spark, folder, "order_lines"), ["customer_key", "reseller_key"], kept=[])
    out = new_output_dir(spark, "customer_sketches")
    sketch_keys(lines.select(*partition, buyer.alias("customer")), partition, ["customer"]).write.parquet(out)
    stored = spark.read.parquet(out)
    earlier = stored.select(
        F.col("measure_group").alias("_group"), F.col("order_year").alias("_year"), F.col("customer").alias("_earlier")
    )
    both = stored.join(earlier, (F.col("measure_group") == F.col("_group")) & (F.col("_year") <= F.col("order_year")))
    before = F.when(F.col("_year") == F.col("order_year") - 1, F.theta_intersection("customer", "_earlier"))
    return both.groupBy(*partition).agg(
        F.max(F.when(F.col("_year") == F.col("order_year"), F.theta_sketch_estimate("customer"))).alias("customers"),
        F.coalesce(F.max(F.theta_sketch_estimate(before)), F.lit(0)).cast("bigint").alias("returning_customers"),
        F.theta_sketch_estimate(F.theta_union_agg("_earlier", LG_CAPACITY)).alias("customers_so_far"),
    ).withColumnRenamed("order_year", "calendar_year")


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that share an order, and how much oftener than chance.

    An order is reduced to its distinct products first, so a repeated product
    adds nothing, and each pair an order yields is a row of the answer.
    """
    codes = load_table(spark, folder, "products").select("product_key", "product_code").where("product_code is not null")
    baskets = clean_lines(spark, folder).join(codes, "product_key").select("sales_order_number", "product_code").distinct()
    together = (
        baskets.withColumnRenamed("product_code", "product_a")
        .join(baskets.withColumnRenamed("product_code", "product_b"), "sales_order_number")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    sold = baskets.groupBy("product_code").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.agg(F.count_distinct("sales_order_number").alias("n")).scalar()
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        together.join(sold.toDF("product_a", "orders_a"), "product_a").join(sold.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a", "product_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together").cast("double") * total / expected).alias("lift"),
        )
    )


def sales_restatement(spark: SparkSession, folder: str, closing_time: str = CLOSING_TIME) -> DataFrame:
    """What lines loaded since ``closing_time`` changed in each order month.

    Both states are grouped by line key, so they meet without another shuffle.
    """
    raw = load_table(spark, folder, "order_lines")

    def state(rows: DataFrame, name: str) -> DataFrame:
        line = F.struct(
            "measure_group", "order_year", F.month("order_date").alias("order_month"), "sales_amount", "order_quantity"
        )
        return clean_order_lines(rows).select(*LINE_KEY, line.alias(name))

    closed = raw.where(F.col("load_ts") < F.lit(closing_time).cast("timestamp"))
    both = state(closed, "before").join(state(raw, "after"), LINE_KEY, "full")
    month = ["measure_group", "order_year", "order_month"]
    old, new = F.col("before"), F.col("after")
    stays = F.coalesce(F.struct(*[old[c] for c in month]) == F.struct(*[new[c] for c in month]), F.lit(False))
    revised = stays & ~(
        old["sales_amount"].eqNullSafe(new["sales_amount"]) & old["order_quantity"].eqNullSafe(new["order_quantity"])
    )
    sides = both.select("before", "after", stays.alias("stays"), revised.alias("revised")).select(
        "stays", "revised", F.posexplode(F.array("before", "after")).alias("is_after", "line")
    ).where("line is not null").select("stays", "revised", "is_after", "line.*")
    is_after = F.col("is_after") == 1
    return sides.groupBy(*month).agg(
        F.sum(F.when(~is_after, F.col("sales_amount"))).cast(MONEY_SUM).alias("sales_before"),
        F.sum(F.when(is_after, F.col("sales_amount"))).cast(MONEY_SUM).alias("sales_after"),
        F.count_if(~is_after).alias("lines_before"),
        F.count_if(is_after).alias("lines_after"),
        F.count_if(is_after & ~F.col("stays")).alias("added_lines"),
        F.count_if(~is_after & ~F.col("stays")).alias("removed_lines"),
        F.count_if(is_after & F.col("revised")).alias("revised_lines"),
    )


def version_in_force_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per subcategory and year by the product version in force on the
    order date, and the lines that name another version.

    Lines are summed per product and day before they meet the versions.
    """
    products = load_table(spark, folder, "products")
    measures = ["internet_sales", "reseller_sales", "line_count"]
    daily = clean_lines(spark, folder).groupBy("product_key", "order_date").agg(*line_measures(measures))
    codes = products.select("product_key", "product_code")
    versions = products.select(
        F.col("product_code").alias("_code"), "valid_from", "valid_to",
        F.struct(
            F.col("product_key").alias("key"), fold_key("subcategory").alias("subcategory")
        ).alias("version"),
    )
    in_force = (F.col("product_code") == F.col("_code")) & (F.col("valid_from") <= F.col("order_date")) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("order_date"))
    )
    chosen = daily.join(codes, "product_key", "left").join(versions, in_force, "left").groupBy(
        "product_key", "order_date", *measures
    ).agg(F.max_by("version", F.struct("valid_from", "version.key")).alias("version"))
    moved = F.when(F.col("version.key") != F.col("product_key"), F.col("line_count")).otherwise(0)
    return chosen.groupBy(
        F.col("version.subcategory").alias("subcategory"), F.year("order_date").alias("order_year")
    ).agg(*readd_measures(measures), F.sum(moved).alias("moved_lines"))

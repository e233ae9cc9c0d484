"""Jobs over the partitioned fact and its declared summaries.

A fact partition is one channel group (``measure_group``) and order year.
Summaries follow ``agg_designs``; their build history follows ``agg_builds``
and, for builds these jobs run, a log they append to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubeforge.functions.calendar import semester_of
from cubeforge.functions.text import fold_key
from cubeforge.operators.clean import LINE_KEY, clean_order_lines, load_order_lines, read_clean_lines, write_clustered
from cubeforge.operators.cube import INTERNET, MONEY_SUM, product_categories, sales_cube_fact
from cubeforge.operators.periods import combine_latest
from cubeforge.operators.slices import lines_on_days
from cubeforge.operators.summaries import (
    BUILD_LOG_SCHEMA,
    MEASURES,
    STORE_SCHEMA,
    apply_changes,
    audit_summaries,
    build_records,
    declared_designs,
    expected_marks,
    fact_partitions,
    last_good_builds,
    read_summary,
    reaggregate,
    stored_marks,
    summarize,
    write_summaries,
)
from cubeforge.plans.common import calendar, clean_lines
from cubeforge.session import cut_lineage, new_output_dir
from cubeforge.sources.tables import load_table

SLICE_YEAR = 2024
SLICE_SEMESTER = 1
SLICE_PRODUCT = 1
CLOSING_TIME = "2025-01-01T00:00:00Z"
STATS_GROUP = "Reseller Sales"
STATS_YEAR = 2023
SEMESTER_DESIGN = ("Internet Sales", "agg_semester_category")


def _stored_clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean fact into a new folder and return it as stored."""
    out = new_output_dir(spark, "order_lines_load")
    clean, _ = load_order_lines(load_table(spark, folder, "order_lines"), f"{out}/clean", None)
    return clean


def semester_slice_sales(spark: SparkSession, folder: str, year: int = SLICE_YEAR,
                         semester: int = SLICE_SEMESTER) -> DataFrame:
    """Internet sales of one semester, read from the fact partitioned by
    channel group and order year: the year and group filters become
    partition filters, so only that year's Internet folder is listed and
    read."""
    stored = _stored_clean_lines(spark, folder)
    lines = stored.where(
        (F.col("measure_group") == INTERNET) & (F.col("order_year") == year) & (F.col("order_semester") == semester)
    )
    return lines.agg(
        F.lit(year).cast("int").alias("calendar_year"),
        F.lit(semester).cast("int").alias("calendar_semester"),
        F.sum("sales_amount").cast(MONEY_SUM).alias("internet_sales"),
    )


def calendar_slice_sales(spark: SparkSession, folder: str, year: int = SLICE_YEAR, quarter: int = 4,
                         weekdays: tuple[int, ...] = (6, 7)) -> DataFrame:
    """Sales per channel group and month on the weekends of one quarter.

    The stored fact is partitioned by order year and knows nothing of quarters and
    weekdays.  The calendar says which days are meant, and only their years are read.
    """
    days = calendar(spark, folder).where(
        (F.col("calendar_year") == year) & (F.col("calendar_quarter") == quarter) & F.col("day_of_week").isin(*weekdays)
    )
    lines = lines_on_days(_stored_clean_lines(spark, folder), days)
    return lines.groupBy("measure_group", F.month("order_date").alias("month_number")).agg(
        F.sum("sales_amount").cast(MONEY_SUM).alias("sales_amount"), F.count(F.lit(1)).alias("line_count")
    )


def clustered_product_sales(spark: SparkSession, folder: str, product_key: int = SLICE_PRODUCT, year: int = SLICE_YEAR,
                            semester: int = SLICE_SEMESTER) -> DataFrame:
    """One product's sales per day and channel group in one semester, read from a fact
    whose files are clustered by order date and product, so that either filter skips
    most files of the year."""
    out = new_output_dir(spark, "clustered_lines")
    write_clustered(clean_lines(spark, folder), out, ["measure_group", "order_year"], ["order_date", "product_key"])
    begins, ends = dt.date(year, 6 * semester - 5, 1), dt.date(year, 6, 30) if semester == 1 else dt.date(year, 12, 31)
    lines = read_clean_lines(spark, out).where(
        (F.col("order_year") == year) & F.col("order_date").between(F.lit(begins), F.lit(ends)) & (F.col("product_key") == product_key)
    )
    return lines.groupBy("measure_group", "order_date").agg(
        F.sum("sales_amount").cast(MONEY_SUM).alias("sales_amount"), F.count(F.lit(1)).alias("line_count")
    )


def partition_name() -> Column:
    """Such as ``Reseller_Sales_2023``."""
    group = F.regexp_replace("measure_group", " ", "_")
    return F.concat(group, F.lit("_"), F.col("partition_year").cast("string"))


def partition_statistics(lines: DataFrame, measure_group: str | None = None,
                         partition_year: int | None = None) -> DataFrame:
    """Row counts and load extent per fact partition, optionally restricted
    to one channel group and/or year (filters applied before aggregating)."""
    if measure_group is not None:
        lines = lines.where(F.col("measure_group") == measure_group)
    if partition_year is not None:
        lines = lines.where(F.col("order_year") == partition_year)
    stats = lines.groupBy("measure_group", F.col("order_year").alias("partition_year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.count_distinct("sales_order_number").cast("bigint").alias("order_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.max("load_ts").alias("last_load_ts"),
    )
    return stats.select(
        "measure_group", "partition_year", partition_name().alias("partition_name"), "line_count", "order_count",
        "first_order_date", "last_order_date", "last_load_ts",
    )


def partition_stats(spark: SparkSession, folder: str, measure_group: str | None = STATS_GROUP,
                    partition_year: int | None = STATS_YEAR) -> DataFrame:
    """Partition statistics of the clean fact, here for one partition."""
    return partition_statistics(clean_lines(spark, folder), measure_group, partition_year)


def semester_ordinals(spark: SparkSession, folder: str) -> DataFrame:
    """Each calendar semester ``(year, semester)`` with its 1-based ordinal.
    The calendar is a fixed-size dimension, so the window is small."""
    semesters = calendar(spark, folder).select("calendar_year", "calendar_semester").distinct()
    order = Window.orderBy("calendar_year", "calendar_semester")
    return semesters.select(
        "calendar_year", "calendar_semester", F.row_number().over(order).cast("bigint").alias("ordinal")
    )


def partition_slice_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest order and ship semester ordinal per fact partition,
    and whether the range overlaps another partition's of the same group."""
    lines = clean_lines(spark, folder)
    ordinals = semester_ordinals(spark, folder)
    dates = calendar(spark, folder).select(F.col("full_date").alias("ship_date"))
    order_sem = lines.groupBy("measure_group", "order_year", "order_semester").agg(F.count(F.lit(1)).alias("_n"))
    ship_sem = (
        lines.join(dates, "ship_date", "left_semi")
        .groupBy("measure_group", "order_year",
                 F.year("ship_date").alias("_y"), semester_of("ship_date").alias("_s"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )

    def ranged(cells: DataFrame, year: str, semester: str, attribute: str) -> DataFrame:
        joined = cells.join(
            ordinals, (F.col(year) == F.col("calendar_year")) & (F.col(semester) == F.col("calendar_semester"))
        )
        return joined.groupBy("measure_group", "order_year").agg(
            F.lit(attribute).alias("attribute"), F.min("ordinal").alias("lo"), F.max("ordinal").alias("hi")
        )

    ranges = cut_lineage(
        ranged(order_sem, "order_year", "order_semester", "order_semester")
        .unionByName(ranged(ship_sem, "_y", "_s", "ship_semester"))
    )
    other = ranges.select(
        F.col("measure_group").alias("_g"), F.col("order_year").alias("_y"), F.col("attribute").alias("_a"),
        F.col("lo").alias("_lo"), F.col("hi").alias("_hi"),
    )
    overlapping = ranges.join(
        other,
        (F.col("measure_group") == F.col("_g")) & (F.col("attribute") == F.col("_a"))
        & (F.col("order_year") != F.col("_y")) & (F.col("_lo") <= F.col("hi")) & (F.col("_hi") >= F.col("lo")),
        "left_semi",
    ).select("measure_group", "order_year", "attribute", F.lit(True).alias("_overlaps"))
    return ranges.join(overlapping, ["measure_group", "order_year", "attribute"], "left").select(
        "measure_group", "order_year", "attribute", "lo", "hi",
        F.coalesce(F.col("_overlaps"), F.lit(False)).alias("overlaps"),
    )


# --- summaries ----------------------------------------------------------------------

def summary_fact(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Clean lines with the attributes summary grains use and the raw
    ``sales_amount`` of the line's own channel group."""
    return sales_cube_fact(clean, products, extra=["sales_amount", "load_ts"])


def cube_fact(spark: SparkSession, folder: str) -> DataFrame:
    return summary_fact(clean_lines(spark, folder), load_table(spark, folder, "products"))


def build_all_summaries(fact: DataFrame, designs: DataFrame, given_builds: DataFrame,
                        store: str, log: str) -> DataFrame:
    """Build every declared design over ``fact`` into ``store`` and append
    one record per design and partition to the log at ``log``.  Returns the
    new log records."""
    spark = fact.sparkSession
    declared = declared_designs(designs)
    write_summaries(summarize(fact, declared), store)
    built = spark.read.parquet(store).groupBy(
        "measure_group", F.col("order_year").alias("partition_year"), "aggregation_name"
    ).agg(F.sum("line_count").alias("line_count"))
    records = cut_lineage(build_records(built, given_builds))
    records.write.mode("append").parquet(log)
    return records


def _built_store(spark: SparkSession, folder: str) -> str:
    out = new_output_dir(spark, "summaries")
    build_all_summaries(
        cube_fact(spark, folder), load_table(spark, folder, "agg_designs"),
        load_table(spark, folder, "agg_builds"), f"{out}/store", f"{out}/builds",
    )
    return f"{out}/store"


def aggregation_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build every declared summary; return the Internet semester-by-category
    summary as stored."""
    store = _built_store(spark, folder)
    return read_summary(spark, store, *SEMESTER_DESIGN).select(
        "calendar_year", "calendar_semester", "category", "sales_amount", "order_quantity", "line_count"
    )


def aggregation_reaggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Internet sales by year and category answered from the stored semester
    summary, not from the fact."""
    store = _built_store(spark, folder)
    return reaggregate(read_summary(spark, store, *SEMESTER_DESIGN), ["calendar_year", "category"])


def aggregation_by_changes(spark: SparkSession, folder: str, closing_time: str = CLOSING_TIME) -> DataFrame:
    """The Internet semester-by-category summary, built from what was loaded before
    ``closing_time`` and then kept current by the lines that came or changed since.

    Only the keys loaded since are resolved again, and only cells they touch move.
    """
    out = new_output_dir(spark, "summary_changes")
    raw, products = load_table(spark, folder, "order_lines"), load_table(spark, folder, "products")
    designs = load_table(spark, folder, "agg_designs")
    since = F.col("load_ts") >= F.lit(closing_time).cast("timestamp")
    before, _ = load_order_lines(raw.where(~since), f"{out}/clean", None)
    write_summaries(summarize(summary_fact(before, products), declared_designs(designs)), f"{out}/store")
    keys = cut_lineage(raw.where(since).select(*LINE_KEY).distinct())
    removed = summary_fact(before.join(keys, LINE_KEY, "left_semi"), products)
    added = summary_fact(clean_order_lines(raw.join(keys, LINE_KEY, "left_semi").select(*raw.columns)), products)
    apply_changes(f"{out}/store", designs, removed, added)
    return read_summary(spark, f"{out}/store", *SEMESTER_DESIGN).select(
        "calendar_year", "calendar_semester", "category", *[name for name, *_ in MEASURES]
    )


def recategorised(lines: DataFrame, before: DataFrame, after: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What :func:`apply_changes` takes when the product table changes: the lines of
    products whose category differs, under the old category and under the new one."""
    old, new = (product_categories(products) for products in (before, after))
    same = old.withColumnRenamed("category", "_before").join(new, "product_key", "full").where(
        F.col("_before").eqNullSafe(F.col("category"))
    )
    keys = old.select("product_key").unionByName(new.select("product_key")).distinct().join(same, "product_key", "left_anti")
    moved = lines.join(keys, "product_key", "left_semi").select(*lines.columns)
    return summary_fact(moved, before), summary_fact(moved, after)


def latest_sales_by_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    """Each subcategory's last date with Internet sales and that day's amount, answered
    from stored latest values per product and year.

    The state of a latest value is a date and what was sold on it.  States combine like
    sums do (:func:`combine_latest`), so the fact is not read again for a coarser level.
    """
    out = new_output_dir(spark, "latest_values")
    lines = clean_lines(spark, folder).select("measure_group", "order_year", "product_key", "order_date", "sales_amount")
    states = combine_latest(lines, "order_date", "sales_amount", ["measure_group", "order_year", "product_key"])
    states.write.partitionBy("measure_group", "order_year").parquet(out)
    stored = spark.read.schema(states.schema).parquet(out).where(F.col("measure_group") == INTERNET)
    members = load_table(spark, folder, "products").select("product_key", fold_key("subcategory").alias("subcategory"))
    found = combine_latest(
        stored.join(members, "product_key").where("subcategory is not null"), "order_date", "sales_amount", ["subcategory"]
    )
    return found.select("subcategory", F.col("order_date").alias("last_date"), F.col("sales_amount").cast(MONEY_SUM).alias("internet_sales"))


def aggregation_partition_stats(spark: SparkSession, folder: str, measure_group: str | None = None,
                                partition_year: int | None = None) -> DataFrame:
    """The size of every stored summary in every partition, beside the lines
    and amounts it covers."""
    stored = spark.read.schema(STORE_SCHEMA).parquet(_built_store(spark, folder)).where("line_count > 0")
    if measure_group is not None:
        stored = stored.where(F.col("measure_group") == measure_group)
    if partition_year is not None:
        stored = stored.where(F.col("order_year") == partition_year)
    return stored.groupBy("measure_group", F.col("order_year").alias("partition_year"), "aggregation_name").agg(
        F.count(F.lit(1)).alias("summary_rows"), F.sum("line_count").alias("line_count"),
        F.sum("sales_amount").cast(MONEY_SUM).alias("sales_amount"),
    ).select(
        "measure_group", "partition_year", "aggregation_name", partition_name().alias("partition_name"),
        "summary_rows", "line_count", "sales_amount",
    )


def unprocessed_aggregations(spark: SparkSession, folder: str) -> DataFrame:
    """Designs that are missing or stale for a fact partition, judged from
    the build log and the partition's latest load."""
    audit = audit_summaries(
        fact_partitions(clean_lines(spark, folder)),
        load_table(spark, folder, "agg_designs"),
        load_table(spark, folder, "agg_builds"),
    )
    return audit.drop("line_count")


def late_rows_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines loaded after their partition's last successful build of
    each design.

    The builds side has one row per design and partition, which Spark broadcasts as
    long as it is small; the lines then never shuffle before the partial aggregate.
    """
    designs = load_table(spark, folder, "agg_designs").select("measure_group", "aggregation_name").distinct()
    built = last_good_builds(load_table(spark, folder, "agg_builds")).join(
        designs, ["measure_group", "aggregation_name"], "left_semi"
    )
    lines = clean_lines(spark, folder).select(
        "measure_group", F.col("order_year").alias("partition_year"), "load_ts", "sales_amount"
    )
    late = lines.join(built, ["measure_group", "partition_year"]).where(
        F.col("load_ts") > F.col("last_built_at")
    )
    return late.groupBy("measure_group", "partition_year", "aggregation_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("late_lines"),
        F.sum("sales_amount").cast(MONEY_SUM).alias("late_sales"),
    )


def refresh_summaries(fact: DataFrame, designs: DataFrame, store: str, log: str) -> DataFrame:
    """Bring every stored summary to what a full build would give, and log it.

    ``fact`` is :func:`summary_fact` over the current clean lines; the log at
    ``log`` holds every build of ``store`` so far.

    Missing and stale partitions are rebuilt.  So are partitions whose totals per
    category are not those of the fact, though no line in them is newer than the build:
    they lost lines, to a revision that moved them elsewhere or withdrew them, or a
    product of theirs has changed its category.  ``action`` tells what the audit of the
    log asked for, so such a partition reads 'kept'.

    The audit is materialised before anything is written, so the returned
    actions describe the state found, not the state left.  Only the rebuilt
    ``(group, design, year)`` partitions of ``store`` are rewritten.
    """
    spark = fact.sparkSession
    keys = ["measure_group", "partition_year", "aggregation_name"]
    builds = spark.read.schema(BUILD_LOG_SCHEMA).parquet(log)
    audit = audit_summaries(fact_partitions(fact), designs, builds)
    expected = expected_marks(fact, declared_designs(designs)).select(*keys, F.col("mark").alias("expected_mark"))
    found = cut_lineage(audit.join(stored_marks(spark, store).drop("lines"), keys, "full").join(expected, keys, "full"))
    outdated = F.col("status").isin("missing", "stale")
    lines = F.coalesce("line_count", F.lit(0))
    todo = found.where(
        F.coalesce(outdated, F.lit(False)) | ~F.col("mark").eqNullSafe(F.col("expected_mark"))
    ).select(*keys, lines.alias("line_count"))
    if todo.limit(1).count():
        wanted = todo.withColumnRenamed("partition_year", "order_year")
        # One row per partition and design; dealt by partition, a year's lines would meet in one task.
        partitions = F.broadcast(wanted.select("measure_group", "order_year").distinct())
        facts = fact.join(partitions, ["measure_group", "order_year"], "left_semi")
        rows = summarize(facts, declared_designs(designs)).join(
            F.broadcast(wanted), ["measure_group", "aggregation_name", "order_year"], "left_semi"
        )
        emptied = wanted.where("line_count = 0")  # dynamic overwrite cannot empty a partition
        write_summaries(rows.unionByName(emptied, allowMissingColumns=True), store)
        build_records(todo, builds).write.mode("append").parquet(log)
    action = F.when(outdated, F.lit("rebuilt")).otherwise(F.lit("kept"))
    return found.where("status is not null").select(*keys, action.alias("action"), "line_count")

"""Cube queries over the sales fact: years, semesters, categories and dates.

The measure is Internet sales and dates are order dates unless a query says
otherwise.  Every query starts from the clean sales fact of the raw order
lines, so late, repeated and revised rows are resolved the same way
everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubeforge.functions.calendar import date_key_of, iso_day_of_week, quarter_of, semester_of
from cubeforge.functions.measures import channel_from_clock, measure_by_name
from cubeforge.operators.cube import (
    INTERNET,
    MONEY_SUM,
    attach_cells,
    category_members,
    cross_members,
    line_measures,
    lines_by_category,
    with_null_member,
)
from cubeforge.operators.members import item, member_set, tail
from cubeforge.operators.periods import flag_single_date, latest_with_value, previous_member
from cubeforge.operators.security import mask_cells, restrict_members, visible_members
from cubeforge.plans.common import calendar, calendar_dates, calendar_years, clean_lines
from cubeforge.session import new_output_dir
from cubeforge.sources.tables import load_table

PINNED_YEAR = 2022
LISTED_YEARS = (2023, 2024, 2026)
SWITCH_AFTER_YEAR = 2021
DIMENSION_ROLE = "analyst_west"
CELL_ROLE = "cell_reviewer"


def _internet_sum(alias: str = "internet_sales"):
    return F.sum("sales_amount").cast(MONEY_SUM).alias(alias)


def _internet_lines(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_lines(spark, folder)
    return clean.where(F.col("measure_group") == INTERNET)


def _internet_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return (
        _internet_lines(spark, folder)
        .groupBy(F.col("order_year").alias("calendar_year"))
        .agg(_internet_sum())
    )


# --- years and semesters -------------------------------------------------------

def internet_sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Internet sales for every calendar year, empty years included (NULL)."""
    years = calendar_years(spark, folder)
    return attach_cells(years, _internet_by_year(spark, folder), ["calendar_year"])


def previous_year_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Internet sales per calendar year beside the preceding year member's."""
    by_year = internet_sales_by_year(spark, folder)
    return previous_member(by_year, ["calendar_year"], "internet_sales", "previous_sales").select(
        "calendar_year", "internet_sales", "previous_sales"
    )


def semester_sales_with_previous(spark: SparkSession, folder: str) -> DataFrame:
    """Internet sales per (year, semester) beside the preceding semester's;
    semester 1 follows the prior year's semester 2."""
    semesters = calendar(spark, folder).select("calendar_year", "calendar_semester").distinct()
    sums = (
        _internet_lines(spark, folder)
        .groupBy(F.col("order_year").alias("calendar_year"), F.col("order_semester").alias("calendar_semester"))
        .agg(_internet_sum())
    )
    cells = attach_cells(semesters, sums, ["calendar_year", "calendar_semester"])
    return previous_member(
        cells, ["calendar_year", "calendar_semester"], "internet_sales", "previous_sales"
    ).select("calendar_year", "calendar_semester", "internet_sales", "previous_sales")


def semester_members(spark: SparkSession, folder: str) -> DataFrame:
    """Every (year, semester) of the calendar with its day count and 1-based
    ordinal in time order.  The window runs over the semester members only."""
    semesters = calendar(spark, folder).groupBy("calendar_year", "calendar_semester").agg(
        F.count(F.lit(1)).cast("bigint").alias("day_count")
    )
    ordinal = F.row_number().over(Window.orderBy("calendar_year", "calendar_semester"))
    return semesters.select(
        "calendar_year", "calendar_semester", "day_count", ordinal.cast("bigint").alias("ordinal")
    )


def year_member_set(spark: SparkSession, folder: str, years=LISTED_YEARS) -> DataFrame:
    """Internet sales for a listed set of years, keeping the listed order."""
    listed = member_set(spark, "calendar_year", list(years))
    by_year = internet_sales_by_year(spark, folder)
    return attach_cells(listed, by_year, ["calendar_year"]).select(
        "list_position", "calendar_year", "internet_sales"
    )


def channel_by_year_switch(spark: SparkSession, folder: str, after_year: int = SWITCH_AFTER_YEAR) -> DataFrame:
    """Per calendar year, the channel picked by a condition on the year
    ('Internet' after ``after_year``, else 'Reseller') and that channel's sales."""
    sums = clean_lines(spark, folder).groupBy(F.col("order_year").alias("calendar_year")).agg(
        *line_measures(["internet_sales", "reseller_sales"])
    )
    cells = attach_cells(calendar_years(spark, folder), sums, ["calendar_year"])
    channel = F.when(F.col("calendar_year") > after_year, F.lit("Internet")).otherwise(F.lit("Reseller"))
    measures = {"Internet": F.col("internet_sales"), "Reseller": F.col("reseller_sales")}
    return cells.withColumn("channel", channel).select(
        "calendar_year", "channel", measure_by_name(F.col("channel"), measures).cast(MONEY_SUM).alias("sales")
    )


# --- categories -----------------------------------------------------------------

def _category_cells(spark: SparkSession, folder: str, keys=(), measures=None) -> tuple[DataFrame, DataFrame]:
    products = load_table(spark, folder, "products")
    cells = lines_by_category(clean_lines(spark, folder), products, keys, measures)
    return cells, products


def category_measures(spark: SparkSession, folder: str) -> DataFrame:
    """All stored measures per category member, the NULL member included when
    some line has no category."""
    cells, products = _category_cells(spark, folder)
    members = with_null_member(category_members(products), cells, ["category"])
    return attach_cells(members, cells, ["category"]).select(
        "category", "internet_sales", "reseller_sales", "order_quantity", "line_count"
    )


def cube_grand_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row with every stored measure over the whole cube."""
    return clean_lines(spark, folder, ["order_quantity", "sales_amount"]).agg(*line_measures())


def category_year_pinned(spark: SparkSession, folder: str, pinned_year: int = PINNED_YEAR) -> DataFrame:
    """Internet sales per category and year beside the category's sales
    pinned to ``pinned_year``: pinning replaces the year, keeps the category."""
    cells, products = _category_cells(spark, folder, ["order_year"], ["internet_sales"])
    cells = cells.withColumnRenamed("order_year", "calendar_year")
    categories = with_null_member(category_members(products), cells, ["category"])
    grid = cross_members(categories, calendar_years(spark, folder))
    dense = attach_cells(grid, cells, ["category", "calendar_year"])
    pinned = cells.where(F.col("calendar_year") == pinned_year).select(
        "category", F.col("internet_sales").alias("sales_2022")
    )
    return attach_cells(dense, pinned, ["category"]).select(
        "category", "calendar_year", "internet_sales", "sales_2022"
    )


def channel_measure_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """A chain of calculated measures per category: a channel name chosen from
    the clock, then that channel's sales; non-empty rows only."""
    cells, _ = _category_cells(spark, folder, (), ["internet_sales", "reseller_sales"])
    measures = {"Internet": F.col("internet_sales"), "Reseller": F.col("reseller_sales")}
    with_channel = cells.withColumn("channel", channel_from_clock())
    return (
        with_channel.select(
            "category", "channel", measure_by_name(F.col("channel"), measures).cast(MONEY_SUM).alias("sales")
        )
        .where(F.col("sales").isNotNull())
    )


# --- category by date -------------------------------------------------------------

def _category_date_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Internet and Reseller sales per (category, calendar date) with facts.

    Starting from facts is exact here: a cell without facts is empty for both
    measures.  Lines on dates outside the calendar count nowhere.
    """
    cells, _ = _category_cells(spark, folder, ["order_date"], ["internet_sales", "reseller_sales"])
    dates = calendar_dates(spark, folder)
    return cells.join(dates, cells["order_date"] == dates["full_date"], "inner").select(
        "category", "full_date", "internet_sales", "reseller_sales"
    )


def category_date_nonempty(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of a channel chosen at run time on the category by date grid,
    non-empty cells only.  The clock picks the channel but never shows."""
    cells = _category_date_cells(spark, folder)
    measures = {"Internet": F.col("internet_sales"), "Reseller": F.col("reseller_sales")}
    return (
        cells.withColumn("channel", channel_from_clock())
        .select("category", "full_date", "channel",
                measure_by_name(F.col("channel"), measures).cast(MONEY_SUM).alias("sales"))
        .where(F.col("sales").isNotNull())
    )


def category_date_proxy_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The category by date grid of Internet sales with emptiness judged by
    Reseller sales, as an emptiness hint naming the wrong measure would."""
    cells = _category_date_cells(spark, folder)
    return cells.where(F.col("reseller_sales").isNotNull()).select(
        "category", "full_date", "internet_sales", "reseller_sales"
    )


def category_date_proxy_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The cells a Reseller-sales emptiness proxy loses ('lost') or wrongly
    keeps ('wrongly_kept') for Internet sales."""
    cells = _category_date_cells(spark, folder)
    differs = F.col("internet_sales").isNull() != F.col("reseller_sales").isNull()
    finding = F.when(F.col("internet_sales").isNotNull(), F.lit("lost")).otherwise(F.lit("wrongly_kept"))
    return cells.where(differs).select(
        "category", "full_date", "internet_sales", "reseller_sales", finding.alias("finding")
    )


def latest_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, the last calendar date with Internet sales and that
    day's amount; categories may differ in their last date."""
    cells = _category_date_cells(spark, folder)
    latest = latest_with_value(cells, "full_date", "internet_sales", by=["category"])
    return latest.select("category", F.col("full_date").alias("last_date"), "internet_sales")


# --- dates ----------------------------------------------------------------------

def nonempty_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every calendar date whose Internet sales sum is not NULL (zero kept)."""
    daily = _internet_lines(spark, folder).groupBy(F.col("order_date").alias("full_date")).agg(_internet_sum())
    return daily.where(F.col("internet_sales").isNotNull()).join(calendar_dates(spark, folder), "full_date", "left_semi")


def last_internet_date(spark: SparkSession, folder: str) -> DataFrame:
    """The last calendar date with Internet sales and that day's sales."""
    return tail(nonempty_dates(spark, folder), [F.col("full_date")], 1)


def tail_five_first_item(spark: SparkSession, folder: str) -> DataFrame:
    """Item 0 of the last five dates with Internet sales, in date order."""
    last_five = tail(nonempty_dates(spark, folder), [F.col("full_date")], 5)
    return item(last_five, [F.col("full_date")], 0)


def _recomputed_current_date(spark: SparkSession, folder: str):
    return nonempty_dates(spark, folder).agg(F.max("full_date")).scalar()


def calendar_with_current_flag(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar with ``is_current`` set to 1 on the last day with Internet
    sales (0 elsewhere, and everywhere if no day qualifies)."""
    cal = calendar(spark, folder)
    flag = flag_single_date(cal, "full_date", _recomputed_current_date(spark, folder))
    return cal.withColumn("source_is_current", F.col("is_current")).withColumn("is_current", flag)


def calendar_current_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Write the calendar with the recomputed current-date flag and return the
    flag beside the source's own."""
    flagged = calendar_with_current_flag(spark, folder)
    path = new_output_dir(spark, "calendar_current_flag")
    flagged.drop("source_is_current").write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    source = calendar(spark, folder).select("date_key", F.col("is_current").alias("source_is_current"))
    return written.join(source, "date_key").select("date_key", "full_date", "is_current", "source_is_current")


def current_date_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Internet sales on the current date, by the recomputed flag and by the
    calendar's own flag (its earliest flagged date).  Exactly one row."""
    daily = _internet_lines(spark, folder).groupBy(F.col("order_date").alias("d")).agg(_internet_sum("v"))
    recomputed = (
        last_internet_date(spark, folder)
        .select(F.lit("recomputed").alias("tag"), F.col("full_date").alias("d"), F.col("internet_sales").alias("v"))
    )
    source_date = calendar(spark, folder).where(F.col("is_current") == 1).agg(F.min("full_date").alias("d"))
    source = source_date.join(daily, "d", "left").select(F.lit("source").alias("tag"), "d", "v")
    both = recomputed.unionByName(source)

    def pick(tag: str, column: str):
        return F.max(F.when(F.col("tag") == tag, F.col(column)))

    return both.agg(
        pick("recomputed", "d").alias("current_date"),
        pick("recomputed", "v").cast(MONEY_SUM).alias("internet_sales"),
        pick("source", "d").alias("source_current_date"),
        pick("source", "v").cast(MONEY_SUM).alias("source_internet_sales"),
    )


def calendar_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Year, semester, quarter and ISO weekday derived from each date, and
    whether the stored attributes and key agree with them."""
    cal = calendar(spark, folder)
    year = F.year("full_date").cast("int")
    semester = semester_of("full_date")
    quarter = quarter_of("full_date")
    weekday = iso_day_of_week("full_date")
    consistent = (
        F.col("date_key").eqNullSafe(date_key_of("full_date"))
        & F.col("calendar_year").eqNullSafe(year)
        & F.col("calendar_semester").eqNullSafe(semester)
        & F.col("calendar_quarter").eqNullSafe(quarter)
        & F.col("day_of_week").eqNullSafe(weekday)
    )
    return cal.select(
        "date_key", "full_date",
        year.alias("calendar_year"), semester.alias("calendar_semester"),
        quarter.alias("calendar_quarter"), weekday.alias("day_of_week"),
        consistent.alias("consistent"),
    )


# --- order year by ship year ----------------------------------------------------------

def _order_ship_cells(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_year", F.year("ship_date").alias("ship_year")).agg(_internet_sum())


def _order_ship_rows(spark: SparkSession, folder: str, order_years: DataFrame, cells: DataFrame) -> DataFrame:
    ship_years = calendar_years(spark, folder).withColumnRenamed("calendar_year", "ship_year")
    dense = cross_members(order_years, ship_years)
    unshipped = cells.where(F.col("ship_year").isNull()).select("order_year", "ship_year").join(
        order_years, "order_year", "left_semi"
    )
    return dense.unionByName(unshipped)


def _order_ship_grid(spark: SparkSession, folder: str, lines: DataFrame, order_years: DataFrame) -> DataFrame:
    cells = _order_ship_cells(lines)
    rows = _order_ship_rows(spark, folder, order_years, cells)
    return attach_cells(rows, cells, ["order_year", "ship_year"]).select("order_year", "ship_year", "internet_sales")


def order_ship_year_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Internet sales by order year and ship year, the calendar playing both
    roles; a NULL ship year row where an order year has unshipped lines."""
    order_years = calendar_years(spark, folder).withColumnRenamed("calendar_year", "order_year")
    return _order_ship_grid(spark, folder, _internet_lines(spark, folder), order_years)


def order_ship_crosstab(spark: SparkSession, folder: str, years: Sequence[int] = range(2019, 2027)) -> DataFrame:
    """The order year by ship year grid pivoted: order years down, one
    ``ship_<year>`` column for each of ``years``."""
    years = list(years)
    lines = _internet_lines(spark, folder).where(F.col("ship_date").isNotNull())
    pivoted = (
        lines.withColumn("ship_year", F.year("ship_date"))
        .groupBy("order_year")
        .pivot("ship_year", years)
        .agg(F.sum("sales_amount").cast(MONEY_SUM))
    )
    pivoted = pivoted.select("order_year", *[F.col(str(y)).alias(f"ship_{y}") for y in years])
    rows = calendar_years(spark, folder).withColumnRenamed("calendar_year", "order_year")
    return rows.join(pivoted, "order_year", "left")


def dimension_security_grid(spark: SparkSession, folder: str, role: str = DIMENSION_ROLE) -> DataFrame:
    """The order year by ship year grid as ``role`` sees it: order years it
    holds no member grant for are hidden together with their facts."""
    grants = load_table(spark, folder, "role_grants")
    visible = visible_members(grants, role, "order_year")
    lines = restrict_members(_internet_lines(spark, folder), visible, "order_year")
    order_years = restrict_members(
        calendar_years(spark, folder).withColumnRenamed("calendar_year", "order_year"), visible, "order_year"
    )
    return _order_ship_grid(spark, folder, lines, order_years)


def cell_security_grid(spark: SparkSession, folder: str, role: str = CELL_ROLE) -> DataFrame:
    """The full order year by ship year grid with the cells ``role`` may not
    see masked (``is_masked``, value NULL)."""
    grants = load_table(spark, folder, "role_grants")
    grid = order_ship_year_grid(spark, folder)
    return mask_cells(grid, grants, role, ["internet_sales"]).select(
        "order_year", "ship_year", "internet_sales", "is_masked"
    )

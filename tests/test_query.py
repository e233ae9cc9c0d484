"""Cube queries put together from levels and measures, and jobs over the same
lines, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cubeforge.operators.clean import CLEAN_SCHEMA
from cubeforge.operators.query import Cube, LatestValue, PinnedValue, PreviousPeriod, query_cube

DEC, JAN, FEB = dt.date(2023, 12, 5), dt.date(2024, 1, 9), dt.date(2024, 2, 1)


def _line(number, group, day, product, amount, employee=None, shipped=None):
    value = None if amount is None else Decimal(amount)
    return (f"SO{number}", 1, group, day, shipped, day.year, 1 + (day.month > 6), product, employee, 2, value, None)


@pytest.fixture(scope="module")
def cube(spark):
    lines = [
        _line(1, "Internet Sales", DEC, 1, "10.00", shipped=JAN),
        _line(2, "Internet Sales", DEC, 2, "0.00", shipped=JAN),
        _line(3, "Reseller Sales", FEB, 1, "7.00", employee=5),
        _line(4, "Internet Sales", JAN, 99, "3.00", shipped=JAN),              # unknown product
        _line(5, "Internet Sales", dt.date(2030, 1, 1), 1, "100.00"),          # outside the calendar
    ]
    products = spark.createDataFrame(
        [(1, "A", "a", " Bikes ", "x", "red"), (2, "B", "b", "Caps", "x", "red"), (3, "C", "c", "Pumps", "y", "red")],
        "product_key bigint, product_code string, product_name string, subcategory string, category string, color string",
    )
    employees = spark.createDataFrame([(5, "E", "t", "d")], "employee_key bigint, full_name string, title string, department string")
    days = spark.createDataFrame([(d,) for d in (DEC, JAN, FEB)], "full_date date").select(
        F.year("full_date").alias("calendar_year"), F.lit(1).alias("calendar_semester"),
        F.quarter("full_date").alias("calendar_quarter"), F.month("full_date").alias("month_number"), "full_date",
    )
    return Cube(spark.createDataFrame(lines, CLEAN_SCHEMA), products, employees, days)


def test_a_month_stays_for_the_sales_of_the_month_before(cube):
    rows = query_cube(
        cube, ["subcategory", "calendar_year", "month_number"], ["internet_sales"],
        {"before": PreviousPeriod("internet_sales"), "change": F.col("internet_sales") - F.col("before")},
    ).collect()
    assert set(map(tuple, rows)) == {
        ("bikes", 2023, 12, Decimal("10.00"), None, None), ("bikes", 2024, 1, None, Decimal("10.00"), None),
        ("caps", 2023, 12, Decimal("0.00"), None, None), ("caps", 2024, 1, None, Decimal("0.00"), None),
        (None, 2024, 1, Decimal("3.00"), None, None), (None, 2024, 2, None, Decimal("3.00"), None),
    }


def test_a_period_finds_the_one_before_whatever_is_filtered(cube):
    before = {"before": PreviousPeriod("internet_sales")}
    year = query_cube(cube, ["calendar_year"], ["internet_sales"], before, members={"calendar_year": [2024]})
    assert [tuple(r) for r in year.collect()] == [(2024, Decimal("3.00"), Decimal("10.00"))]
    # the quarter is not shown, but narrows the months that are
    month = query_cube(cube, ["calendar_year", "month_number"], ["internet_sales"], before, members={"calendar_quarter": [1]})
    assert set(map(tuple, month.collect())) == {(2024, 1, Decimal("3.00"), Decimal("10.00")), (2024, 2, None, Decimal("3.00"))}
    # one month of each year beside the same month of the year before
    january = query_cube(cube, ["calendar_year"], ["internet_sales"], before, members={"month_number": [1]}, keep_empty=True)
    assert set(map(tuple, january.collect())) == {(2024, Decimal("3.00"), None)}


def test_latest_value_per_row_and_over_the_whole_cube(cube):
    latest = {"last": LatestValue("internet_sales")}
    rows = query_cube(cube, ["subcategory"], ["line_count"], latest).collect()
    assert set(map(tuple, rows)) == {
        ("bikes", 2, Decimal("10.00"), DEC), ("caps", 1, Decimal("0.00"), DEC), (None, 1, Decimal("3.00"), JAN),
    }
    assert [tuple(r) for r in query_cube(cube, [], ["line_count"], latest).collect()] == [(4, Decimal("3.00"), JAN)]


def test_a_pinned_member_replaces_the_rows_own(cube):
    pinned = {"in_2023": PinnedValue("internet_sales", {"calendar_year": [2023]})}
    rows = query_cube(cube, ["subcategory", "calendar_year"], ["internet_sales"], pinned, members={"calendar_year": [2024]})
    assert set(map(tuple, rows.collect())) == {
        ("bikes", 2024, None, Decimal("10.00")), (None, 2024, Decimal("3.00"), None),
    }


def test_filter_by_a_level_that_is_not_shown_and_keep_empty_members(cube):
    rows = query_cube(cube, ["category"], ["internet_sales"], members={"ship_year": [2024]}, keep_empty=True).collect()
    assert set(map(tuple, rows)) == {("x", Decimal("10.00")), ("y", None), (None, Decimal("3.00"))}
    rows = query_cube(cube, ["employee_key"], ["line_count"], members={"subcategory": ["bikes", None]}).collect()
    assert set(map(tuple, rows)) == {(5, 1), (None, 2)}


def test_without_levels_the_whole_cube_is_one_row(cube):
    assert [tuple(r) for r in query_cube(cube, []).collect()] == [(Decimal("13.00"), Decimal("7.00"), 8, 4)]


def test_unknown_names_are_rejected(cube):
    with pytest.raises(ValueError, match="levels"):
        query_cube(cube, ["colour"])
    with pytest.raises(ValueError, match="measures"):
        query_cube(cube, ["category"], ["profit"])
    with pytest.raises(ValueError, match="measures"):
        query_cube(cube, ["calendar_year"], calculated={"before": PreviousPeriod("profit")})

"""Summary designs on a few hand-built cube facts."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
from decimal import Decimal

import pytest

from cubeforge.operators.summaries import (
    BUILD_LOG_SCHEMA, STORE_SCHEMA, apply_changes, declared_designs, read_summary, summarize, write_summaries,
)
from cubeforge.plans.summaries import build_all_summaries, recategorised, refresh_summaries, summary_fact

FACT = (
    "measure_group string, order_year int, order_semester int, order_date date, ship_year int, category string, "
    "product_key long, employee_key long, order_quantity int, sales_amount decimal(18,2)"
)
DESIGNS = "measure_group string, aggregation_name string, grain array<string>"


def test_designs_with_reordered_levels_have_every_row_once(spark):
    day = dt.date(2023, 5, 1)
    fact = spark.createDataFrame(
        [("Internet Sales", 2023, 1, day, 2023, "Bikes", 1, 2, 1, Decimal(amount)) for amount in ("10.00", "20.00")], FACT
    )
    designs = spark.createDataFrame([
        ("Internet Sales", "a", ["calendar_year", "category"]), ("Internet Sales", "b", ["category", "calendar_year"]),
        ("Reseller Sales", "a", ["category"]),
    ], DESIGNS)
    rows = [(r.aggregation_name, r.calendar_year, r.category, r.product_key, r.sales_amount, r.line_count)
            for r in summarize(fact, declared_designs(designs)).collect()]
    assert sorted(rows) == [(name, 2023, "Bikes", None, Decimal("30.00"), 2) for name in ("a", "b")]


def test_lines_of_a_measure_group_do_not_meet_in_one_task(spark):
    designs = spark.createDataFrame([("Internet Sales", "a", ["category"])], DESIGNS)
    plan = summarize(spark.createDataFrame([], FACT), designs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert all("order_year" in keys for keys in re.findall(r"hashpartitioning\((.*?)\)", plan))


def test_unknown_levels_are_rejected(spark):
    with pytest.raises(ValueError, match="colour"):
        declared_designs(spark.createDataFrame([("Internet Sales", "a", ["colour"])], DESIGNS))


def test_refresh_equals_a_full_build_after_lines_have_moved(spark):
    def fact(*lines):
        rows = [("Internet Sales", year, 1, dt.date(year, 5, 1), year, "Bikes", 1, 2, 1, Decimal(amount), loaded)
                for year, amount, loaded in lines]
        return spark.createDataFrame(rows, f"{FACT}, load_ts timestamp")

    early, late = dt.datetime(2020, 1, 1), dt.datetime(2100, 1, 1)
    designs = spark.createDataFrame([("Internet Sales", "a", ["calendar_year"])], DESIGNS)
    out = tempfile.mkdtemp(prefix="summaries-")
    store, log = f"{out}/store", f"{out}/log"
    none = spark.createDataFrame([], BUILD_LOG_SCHEMA)
    build_all_summaries(fact((2022, "5.00", early), (2023, "10.00", early), (2023, "20.00", early)), designs, none, store, log)
    # the lines of 5.00 and 10.00 were revised and are now of 2024
    now = fact((2024, "5.00", late), (2024, "10.00", late), (2023, "20.00", early))
    actions = {r.partition_year: (r.action, r.line_count) for r in refresh_summaries(now, designs, store, log).collect()}
    assert actions == {2023: ("kept", 1), 2024: ("rebuilt", 2)}
    stored = {r.calendar_year: r.sales_amount for r in read_summary(spark, store, "Internet Sales", "a").collect()}
    assert stored == {2023: Decimal("20.00"), 2024: Decimal("15.00")}


LINES = (
    "sales_order_number string, line_number int, measure_group string, order_date date, ship_date date, order_year int, "
    "order_semester int, product_key bigint, employee_key bigint, order_quantity int, sales_amount decimal(18,2), load_ts timestamp"
)


def _lines(spark, *lines):
    loaded = dt.datetime(2020, 1, 1)
    return spark.createDataFrame([
        (f"SO{order}", 1, "Internet Sales", dt.date(year, 5, 1), None, year, 1, product, None, 1, amount and Decimal(amount), loaded)
        for order, year, product, amount in lines
    ], LINES)


def _products(spark, **categories):
    return spark.createDataFrame([(int(k[1:]), c) for k, c in categories.items()], "product_key bigint, category string")


def _stored(spark, store):
    return sorted(map(tuple, spark.read.schema(STORE_SCHEMA).parquet(store).where("line_count > 0").collect()), key=str)


def test_changes_leave_the_summaries_of_a_full_build(spark):
    designs = spark.createDataFrame([
        ("Internet Sales", "by_category", ["calendar_year", "category"]), ("Internet Sales", "by_product", ["product_key"]),
    ], DESIGNS)
    declared, out = declared_designs(designs), tempfile.mkdtemp(prefix="summaries-")
    old, new = _products(spark, p1="Bikes", p2="Caps", p3="Caps"), _products(spark, p1="Bikes", p2="Bikes", p4="Caps")
    same = [(1, 2023, 1, "10.00"), (2, 2023, 2, "5.00"), (3, 2024, 3, None)]
    before = _lines(spark, *same, (4, 2022, 1, "7.00"), (5, 2023, 2, "1.00"), (6, 2024, 3, "9.00"))
    write_summaries(summarize(summary_fact(before, old), declared), f"{out}/store")
    # order 4 was withdrawn, 5 moved to another year, 6 lost its amount, 7 is new
    removed = _lines(spark, (4, 2022, 1, "7.00"), (5, 2023, 2, "1.00"), (6, 2024, 3, "9.00"))
    added = _lines(spark, (5, 2024, 2, "1.00"), (6, 2024, 3, None), (7, 2021, 99, "2.00"))
    done = apply_changes(f"{out}/store", designs, summary_fact(removed, old), summary_fact(added, old))
    assert {(r.partition_year, r.line_count) for r in done.collect()} == {(2021, 1), (2022, 0), (2023, 2), (2024, 3)}
    now = _lines(spark, *same, (5, 2024, 2, "1.00"), (6, 2024, 3, None), (7, 2021, 99, "2.00"))
    write_summaries(summarize(summary_fact(now, old), declared), f"{out}/full")
    assert _stored(spark, f"{out}/store") == _stored(spark, f"{out}/full")
    # then two products change their category: 2, and 3 by leaving the table
    apply_changes(f"{out}/store", designs, *recategorised(now, old, new))
    write_summaries(summarize(summary_fact(now, new), declared), f"{out}/full")
    assert _stored(spark, f"{out}/store") == _stored(spark, f"{out}/full")


def test_refresh_notices_that_a_product_changed_its_category(spark):
    designs = spark.createDataFrame([("Internet Sales", "a", ["category"]), ("Internet Sales", "b", ["calendar_year"])], DESIGNS)
    out = tempfile.mkdtemp(prefix="summaries-")
    lines = _lines(spark, (1, 2023, 1, "10.00"), (2, 2023, 2, "5.00"), (3, 2024, 1, "1.00"))
    old, new = _products(spark, p1="Bikes", p2="Caps"), _products(spark, p1="Bikes", p2="Bikes")
    build_all_summaries(summary_fact(lines, old), designs, spark.createDataFrame([], BUILD_LOG_SCHEMA), f"{out}/store", f"{out}/log")
    actions = refresh_summaries(summary_fact(lines, new), designs, f"{out}/store", f"{out}/log").collect()
    assert {r.action for r in actions} == {"kept"} and len(actions) == 4
    stored = {(r.order_year, r.category): r.sales_amount for r in read_summary(spark, f"{out}/store", "Internet Sales", "a").collect()}
    assert stored == {(2023, "bikes"): Decimal("15.00"), (2024, "bikes"): Decimal("1.00")}

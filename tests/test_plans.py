"""Physical plans: partition pruning reaches the scan, cube queries stay in
the JVM, and sparse grids never pair every member with every other."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from cubeforge.operators.clean import write_clustered
from cubeforge.plans import hierarchy, loads, sales, summaries
from cubeforge.plans.common import clean_lines


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_semester_slice_reads_only_its_partition(spark, medium_dir):
    plan = _plan(summaries.semester_slice_sales(spark, medium_dir))
    assert "PartitionFilters" in plan
    assert "(order_year#" in plan and "= 2024)" in plan
    assert "Internet Sales" in plan.split("PartitionFilters")[1].splitlines()[0]


def test_calendar_filters_prune_the_stored_fact_at_run_time(spark, medium_dir):
    plan = _plan(summaries.calendar_slice_sales(spark, medium_dir))
    filters = [line for line in plan.splitlines() if "PartitionFilters" in line and "order_year" in line]
    assert filters and all("dynamicpruning" in line for line in filters)


def test_comments_cross_no_shuffle(spark, medium_dir):
    for job in (loads.order_lines_quarantine, sales.internet_sales_by_year):
        operators = _plan(job(spark, medium_dir)).split("\n\n")
        exchanges = [text for text in operators if ") Exchange" in text.split("\n")[0]]
        assert exchanges and not [text for text in exchanges if "order_comment" in text]


def test_filters_skip_most_files_of_a_clustered_table(spark, medium_dir, tmp_path):
    lines = clean_lines(spark, medium_dir).where("order_year = 2023 and measure_group = 'Reseller Sales'")
    write_clustered(lines, str(tmp_path / "t"), ["order_year"], ["order_date", "product_key"], files=16)
    stored = spark.read.parquet(str(tmp_path / "t"))
    assert stored.count() == lines.count()
    ranges = stored.groupBy(F.input_file_name()).agg(
        *[f(c).alias(f"{n}_{c}") for c in ("order_date", "product_key") for n, f in (("lo", F.min), ("hi", F.max))]
    ).collect()
    middle = stored.agg(F.percentile_approx("product_key", 0.7)).first()[0]
    of_product = sum(r.lo_product_key <= middle <= r.hi_product_key for r in ranges)
    of_month = sum(r.lo_order_date <= dt.date(2023, 3, 31) and r.hi_order_date >= dt.date(2023, 3, 1) for r in ranges)
    assert len(ranges) >= 12 and of_product <= len(ranges) / 2 and of_month <= len(ranges) / 2


@pytest.mark.parametrize("job", [
    sales.category_date_nonempty,
    sales.category_date_proxy_filter,
    sales.category_date_proxy_audit,
    sales.latest_sales_by_category,
    hierarchy.level2_rollup,
])
def test_no_python_and_no_cartesian_pairs(spark, medium_dir, job):
    plan = _plan(job(spark, medium_dir))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan, operator


def test_scans_read_only_the_columns_they_need(spark, medium_dir):
    plan = _plan(sales.calendar_attributes(spark, medium_dir))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and "month_name" not in read[0]

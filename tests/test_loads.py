"""The clean load, the batch merge and the streamed daily totals on small
hand-built order lines."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from cubeforge.operators.clean import clean_order_lines, load_order_lines, quarantine_order_lines
from cubeforge.operators.merge import merge_batch
from cubeforge.sources.tables import SCHEMAS
from cubeforge.streaming.order_totals import daily_changes, daily_totals, run_daily_totals

SCHEMA = ", ".join(f"{c} {t.simpleString()}" for c, t in SCHEMAS["order_lines"])
D = dt.date(2024, 3, 1)


def _line(order, line, channel, ts_day, amount, qty=1, order_date=D, comment=None, reseller=None):
    return (order, line, channel, order_date, D, D, 1, 2, reseller, None, "USD", qty, Decimal("1.0000"), 0.0,
            None if amount is None else Decimal(amount), Decimal("0.00"), None, comment,
            dt.datetime(2024, 3, ts_day))


# Made-up order lines covering repeats, revisions, ties, bad channels and
# missing dates.
ROWS = [
    _line("SO1", 1, "Internet", 2, "10.00"),
    _line("SO1", 1, "Internet", 2, "10.00"),                      # exact repeat
    _line("SO2", 1, "Reseller", 2, "5.00"),
    _line("SO2", 1, "reseller ", 5, "7.00", qty=2),               # later revision wins
    _line("SO3", 1, "Internet", 3, "1.00", comment="a"),
    _line("SO3", 1, "Internet", 3, "1.00", reseller=None, comment=None),  # tie: differs only in a NULL
    _line("SO4", 1, "", 3, "2.00"),                               # bad channel
    _line("SO5", 1, "Internet", 3, "3.00", order_date=None),      # no order date
    _line("SO6", 1, "INTERNET", 4, None),                         # NULL amount stays NULL
    _line("SO7", 1, "Internet", 2, "9.00"),
    _line("SO7", 1, "", 6, "9.00"),                               # later version invalid: withdrawn
]


def test_clean_load_rules(spark):
    raw = spark.createDataFrame(ROWS, SCHEMA)
    clean = {(r["sales_order_number"], r["line_number"]): r for r in clean_order_lines(raw).collect()}
    assert set(clean) == {("SO1", 1), ("SO2", 1), ("SO6", 1)}
    assert clean[("SO2", 1)]["sales_amount"] == Decimal("7.00")
    assert clean[("SO2", 1)]["measure_group"] == "Reseller Sales"
    assert clean[("SO6", 1)]["sales_amount"] is None
    reasons = sorted((r["sales_order_number"], r["reason"], r["copies"]) for r in quarantine_order_lines(raw).collect())
    assert reasons == [("SO3", "ambiguous_version", 1), ("SO3", "ambiguous_version", 1),
                       ("SO4", "bad_channel", 1), ("SO5", "no_order_date", 1), ("SO7", "bad_channel", 1)]


def test_merge_equals_a_full_load_and_is_idempotent(spark):
    raw = spark.createDataFrame(ROWS, SCHEMA)
    cut = F.col("load_ts") < F.lit("2024-03-04").cast("timestamp")
    out = tempfile.mkdtemp(prefix="merge-")
    load_order_lines(raw.where(cut), f"{out}/clean", f"{out}/quarantine")
    batch = raw.where(~cut)
    first = merge_batch(f"{out}/clean", batch, f"{out}/merge1")
    want = sorted(map(tuple, clean_order_lines(raw).collect()))
    assert sorted(map(tuple, first.collect())) == want
    again = merge_batch(f"{out}/clean", batch, f"{out}/merge2")
    assert sorted(map(tuple, again.collect())) == want
    resumed = merge_batch(f"{out}/clean", batch, f"{out}/merge1")
    assert sorted(map(tuple, resumed.collect())) == want


def test_stream_totals_survive_a_restart(spark):
    raw = spark.createDataFrame(ROWS, SCHEMA)
    work = tempfile.mkdtemp(prefix="stream-")
    days = sorted({r[-1].day for r in ROWS})
    for i, day in enumerate(days):
        raw.where(F.dayofmonth("load_ts") == day).coalesce(1).write.parquet(f"{work}/source/{i:03d}")
        if i == 1:
            run_daily_totals(spark, f"{work}/source/*", f"{work}/ckpt", f"{work}/out")
    run_daily_totals(spark, f"{work}/source/*", f"{work}/ckpt", f"{work}/out")
    run_daily_totals(spark, f"{work}/source/*", f"{work}/ckpt", f"{work}/out")
    got = sorted(map(tuple, daily_totals(spark, f"{work}/out").collect()))
    assert got == [
        ("Internet Sales", D, Decimal("10.00"), 2, 2),
        ("Reseller Sales", D, Decimal("7.00"), 2, 1),
    ]


def test_stream_reports_the_days_that_a_revision_changes(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    moved_to = D + dt.timedelta(days=1)
    landings = [
        [_line("SO1", 1, "Internet", 1, "10.00"), _line("SO2", 1, "Internet", 1, "5.00")],
        [_line("SO1", 1, "Internet", 1, "10.00")],                                # a repeat
        [_line("SO1", 1, "Internet", 2, "12.00", order_date=moved_to)],
    ]
    for number, rows in enumerate(landings):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{work}/source/{number}")
        run_daily_totals(spark, f"{work}/source/*", f"{work}/ckpt", f"{work}/out")
    changes = daily_changes(spark, f"{work}/out").collect()
    assert sorted((r.batch_id, r.order_date, r.sales_amount, r.line_count) for r in changes) == [
        (0, D, Decimal("15.00"), 2), (2, D, Decimal("-10.00"), -1), (2, moved_to, Decimal("12.00"), 1),
    ]


def test_stream_keeps_lines_only_where_it_writes_them(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    late_tie = _line("SO1", 1, "Internet", 2, "11.00")
    landings = [
        [_line("SO1", 1, "Internet", 2, "10.00"), _line("SO2", None, "Internet", 1, "5.00")],
        [late_tie, _line("SO2", None, "Internet", 3, "6.00")],   # ambiguous from now on; a revision without a line number
        [_line("SO1", 1, "Internet", 1, "9.00")],                # older than the tie
    ]
    for number, rows in enumerate(landings):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{work}/source/{number}")
        run_daily_totals(spark, f"{work}/source/*", f"{work}/ckpt", f"{work}/out")
    assert [(r.sales_amount, r.line_count) for r in daily_totals(spark, f"{work}/out").collect()] == [(Decimal("6.00"), 1)]
    assert not os.path.exists(f"{work}/ckpt/state")


def test_clean_load_sorts_only_what_it_keeps(spark):
    plan = clean_order_lines(spark.createDataFrame(ROWS, SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    aggregate = next(line for line in plan.splitlines() if "Aggregate" in line)
    assert "sales_amount" in aggregate and "order_comment" not in aggregate


def test_clean_load_sorts_only_the_columns_asked_for(spark):
    raw = spark.createDataFrame(ROWS, SCHEMA)
    few = clean_order_lines(raw, kept=["sales_amount"])
    plan = few._jdf.queryExecution().optimizedPlan().toString().splitlines()
    aggregate = next(line for line in plan if "Aggregate" in line)
    assert "sales_amount" in aggregate
    assert not any(c in aggregate for c in ("ship_date", "product_key", "employee_key", "order_quantity"))
    assert sorted(few.collect()) == sorted(clean_order_lines(raw).select(*few.columns).collect())


def test_merge_empties_a_partition_and_is_not_replayed(spark):
    out = tempfile.mkdtemp(prefix="merge-")
    old = _line("SO1", 1, "Internet", 2, "10.00", order_date=dt.date(2023, 5, 1))
    moved = _line("SO1", 1, "Internet", 4, "10.00")
    later = _line("SO2", 1, "Internet", 5, "3.00")
    load_order_lines(spark.createDataFrame([old], SCHEMA), f"{out}/clean", None)
    for work, batch in (("first", moved), ("second", later), ("first", moved)):
        merged = merge_batch(f"{out}/clean", spark.createDataFrame([batch], SCHEMA), f"{out}/{work}")
    assert {(r.sales_order_number, r.order_year) for r in merged.collect()} == {("SO1", 2024), ("SO2", 2024)}


def test_merge_keeps_a_rejected_key_out_until_a_later_version(spark):
    out = tempfile.mkdtemp(prefix="merge-")
    paths = f"{out}/clean", f"{out}/quarantine"
    raw = [_line("SO1", 1, "Internet", 1, "1.00"), _line("SO2", 1, "", 10, "2.00"), _line("SO3", 1, "Internet", 10, "3.00")]
    load_order_lines(spark.createDataFrame(raw, SCHEMA), *paths)
    batches = [
        [_line("SO2", 1, "Internet", 5, "2.00"), _line("SO3", 1, "Internet", 10, "4.00")],  # too old; a tie
        [_line("SO3", 1, "Internet", 9, "5.00")],                                        # older than the tie
        [_line("SO2", 1, "Internet", 12, "6.00")],
    ]
    for number, batch in enumerate(batches):
        raw += batch
        merged = merge_batch(paths[0], spark.createDataFrame(batch, SCHEMA), f"{out}/{number}", paths[1])
        want = clean_order_lines(spark.createDataFrame(raw, SCHEMA)).collect()
        assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, want))
    assert {r.sales_order_number for r in merged.collect()} == {"SO1", "SO2"}

"""Updates, optimistic edits and constraint checks on small tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cubeforge.functions.text import append_suffix
from cubeforge.operators.constraints import key_violations, not_null_violations, type_violations
from cubeforge.operators.edits import apply_judged_edits, judge_edits, update_at, update_where
from cubeforge.operators.positions import with_position
from cubeforge.plans.catalog import catalog_order

CATALOG = "row_nr bigint, obj_name string, col_name string, data_type string, obj_type string, is_nullable boolean"
EDITS = ("edit_id bigint, session_id bigint, row_nr bigint, edit_kind string, read_data_type string, "
         "new_data_type string, read_at timestamp, committed_at timestamp")
T0 = dt.datetime(2024, 1, 1)


def _table(spark, values):
    return spark.createDataFrame([(k, "o", "c", v, "U", True) for k, v in values], CATALOG)


def test_update_reads_the_old_row_and_keeps_null(spark):
    table = _table(spark, [(1, "int"), (2, None), (3, "bit")])
    out = update_where(table, F.col("row_nr") <= 2, {"data_type": append_suffix("data_type", "?")})
    assert {r["row_nr"]: r["data_type"] for r in out.collect()} == {1: "int?", 2: None, 3: "bit"}


def test_update_at_positions_ignores_repeats_and_outside_positions(spark):
    indexed = with_position(_table(spark, [(10, "a"), (20, "b"), (30, "c")]), catalog_order())
    out = update_at(indexed, [1, 1, 3, 9], {"data_type": append_suffix("data_type", "!")})
    assert {r["row_nr"]: r["data_type"] for r in out.collect()} == {10: "a!", 20: "b", 30: "c!"}


def test_optimistic_edits_follow_commit_order(spark):
    # Row 1 was changed by another session after this one read it; row 4 was deleted.
    table = _table(spark, [(1, "int?"), (2, "bit"), (3, None), (5, "text"), (6, "a"), (6, "b")])
    edits = spark.createDataFrame([
        (1, 100, 1, "update", "int", "int!", T0, T0 + dt.timedelta(minutes=1)),
        (2, 100, 2, "UPDATE ", "bit", "bit!", T0, T0 + dt.timedelta(minutes=2)),
        (3, 100, 3, "update", None, None, T0, T0 + dt.timedelta(minutes=3)),
        (4, 100, 4, "update", "date", "date!", T0, T0 + dt.timedelta(minutes=4)),
        (5, 200, 2, "update", "bit", "bit?", T0, T0 + dt.timedelta(minutes=5)),
        (6, 200, 2, "delete", "bit!", None, T0, T0 + dt.timedelta(minutes=6)),
        (7, 200, 2, "update", "bit!", "x", T0, T0 + dt.timedelta(minutes=7)),
        (8, 300, 6, "update", "a", "z", T0, T0 + dt.timedelta(minutes=8)),
    ], EDITS)
    judged = judge_edits(table, edits)
    got = {r["edit_id"]: (r["outcome"], r["before"], r["after"]) for r in judged.collect()}
    assert got == {
        1: ("conflict", "int?", "int?"),
        2: ("applied", "bit", "bit!"),
        3: ("applied", None, None),
        4: ("missing", None, None),
        5: ("conflict", "bit!", "bit!"),
        6: ("applied", "bit!", None),
        7: ("missing", None, None),
        8: ("ambiguous", None, None),
    }
    after = sorted((r["row_nr"], r["data_type"]) for r in apply_judged_edits(table, judged).collect())
    assert after == [(1, "int?"), (3, None), (5, "text"), (6, "a"), (6, "b")]


def _judge_one_by_one(values, edits):
    state, outcomes = dict(values), {}
    for edit_id, _, row, kind, read, new, _, _ in sorted(edits, key=lambda e: (e[7], e[0])):
        if row not in state:
            outcomes[edit_id] = ("missing", None, None)
        elif state[row] != read:
            outcomes[edit_id] = ("conflict", state[row], state[row])
        elif kind == "delete":
            outcomes[edit_id] = ("applied", state.pop(row), None)
        else:
            outcomes[edit_id] = ("applied", read, new)
            state[row] = new
    return outcomes


@settings(max_examples=6, deadline=None)
@given(st.randoms(use_true_random=False))
def test_random_edits_match_a_loop(spark, random):
    # made-up edits, most of them of row 1
    values = [(1, "a"), (2, None), (3, "b")]
    edits = [
        (i, 1, random.choice([1, 1, 1, 1, 2, 3]), "delete" if random.random() < 0.02 else "update",
         random.choice(["a", "b", None]), random.choice(["a", "b", None]), T0, T0 + dt.timedelta(minutes=random.randrange(60)))
        for i in range(80)
    ]
    judged = judge_edits(_table(spark, values), spark.createDataFrame(edits, EDITS), num_partitions=5)
    got = {r.edit_id: (r.outcome, r.before, r.after) for r in judged.collect()}
    assert got == _judge_one_by_one(values, edits)


def test_constraint_checks(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k bigint")
    keys = {r["k"]: r["occurrences"] for r in key_violations(df, ["k"]).collect()}
    assert keys == {2: 2, None: 1}
    nulls = {r["column_name"]: r["violations"] for r in not_null_violations(df).collect()}
    assert nulls == {"k": 1}
    text = spark.createDataFrame([("1",), ("x",), (None,), ("",)], "v string")
    assert type_violations(text, "v", "int").count() == 3

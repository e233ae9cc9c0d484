"""Dense positions, bulk fetches and replayed cursor sessions, checked
against a plain Python cursor."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cubeforge.operators.positions import (
    fetch_absolute,
    fetch_relative,
    fetch_stored,
    replay_sessions,
    store_positions,
    with_position,
)
from cubeforge.plans.catalog import catalog_order

CATALOG = "row_nr bigint, obj_name string, col_name string, data_type string, obj_type string, is_nullable boolean"
REQUESTS = "request_id bigint, session_id bigint, step_no int, fetch_kind string, cnt bigint"
KINDS = ["NEXT", "PRIOR", "FIRST", "LAST", "ABSOLUTE", "RELATIVE", " next ", "Relative", "SKIP"]


def _catalog(spark, keys):
    rows = [(k, f"obj{i}", f"col{i}", "int", "U", i % 2 == 0) for i, k in enumerate(keys)]
    return spark.createDataFrame(rows, CATALOG)


def _python_positions(keys):
    """Keys in catalog order: row_nr ascending with NULLs last, then obj_name."""
    indexed = [(k, f"obj{i}") for i, k in enumerate(keys)]
    return sorted(indexed, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1]))


def _python_replay(n, requests):
    out, pos = {}, {}
    for rid, sid, step, kind, cnt in sorted(requests, key=lambda r: (r[1], r[2], r[0])):
        p = pos.get(sid, 0)
        k = kind.strip().lower()
        if k == "next":
            t = p + 1
        elif k == "prior":
            t = p - 1
        elif k == "first":
            t = 1
        elif k == "last":
            t = n
        elif k == "relative" and cnt is not None:
            t = p + cnt
        elif k == "absolute" and cnt is not None:
            t = cnt if cnt > 0 else (n + 1 + cnt if cnt < 0 else 0)
        else:
            out[rid] = (-1, p)
            continue
        if 1 <= t <= n:
            pos[sid] = t
            out[rid] = (0, t)
        else:
            pos[sid] = 0 if t < 1 else n + 1
            out[rid] = (-1, pos[sid])
    return out


def test_positions_are_dense_and_follow_the_key(spark):
    keys = [30, 10, None, 20, 50, 40]
    indexed = with_position(_catalog(spark, keys), catalog_order(), num_partitions=3)
    got = [(r["pos"], r["row_nr"], r["obj_name"]) for r in indexed.orderBy("pos").collect()]
    want = [(i + 1, k, o) for i, (k, o) in enumerate(_python_positions(keys))]
    assert got == want


def test_absolute_and_relative_fetches(spark):
    indexed = with_position(_catalog(spark, [10, 20, 30]), catalog_order())
    requests = spark.createDataFrame([(1, 1), (2, -1), (3, 0), (4, 4), (5, -4)], "request_id bigint, cnt bigint")
    got = {r["request_id"]: (r["fs"], r["row_nr"]) for r in fetch_absolute(indexed, requests).collect()}
    assert got == {1: (0, 10), 2: (0, 30), 3: (-1, None), 4: (-1, None), 5: (-1, None)}
    rel = spark.createDataFrame([(1, 3, -1), (2, 3, 0), (3, 3, 1)], "request_id bigint, anchor bigint, cnt bigint")
    got = {r["request_id"]: (r["fs"], r["row_nr"]) for r in fetch_relative(indexed, rel).collect()}
    assert got == {1: (0, 20), 2: (0, 30), 3: (-1, None)}


def test_every_fetch_on_an_empty_table_fails(spark):
    indexed = with_position(_catalog(spark, []), catalog_order())
    requests = spark.createDataFrame([(1, 1), (2, -1)], "request_id bigint, cnt bigint")
    assert [r["fs"] for r in fetch_absolute(indexed, requests).collect()] == [-1, -1]


def test_manual_script_ends_where_expected(spark):
    # 50 NEXT, 30 PRIOR, ABSOLUTE 60, RELATIVE +10, RELATIVE -10 over 100 rows.
    script = [("NEXT", None)] * 50 + [("PRIOR", None)] * 30 + [("ABSOLUTE", 60), ("RELATIVE", 10), ("RELATIVE", -10)]
    rows = [(i + 1, 7, i + 1, kind, cnt) for i, (kind, cnt) in enumerate(script)]
    indexed = with_position(_catalog(spark, list(range(100))), catalog_order())
    replayed = replay_sessions(indexed, spark.createDataFrame(rows, REQUESTS))
    pos = {r["step_no"]: r["pos"] for r in replayed.collect()}
    assert [pos[50], pos[80], pos[81], pos[82], pos[83]] == [50, 20, 60, 70, 60]


@settings(max_examples=10, deadline=None)
@given(
    st.integers(min_value=0, max_value=12),
    st.lists(
        st.tuples(st.integers(0, 3), st.sampled_from(KINDS), st.one_of(st.none(), st.integers(-15, 15))),
        min_size=1, max_size=40,
    ),
)
def test_random_sessions_match_a_python_cursor(spark, n, script):
    keys = list(range(n))
    requests = [(i, sid, i // 4 + 1, kind, cnt) for i, (sid, kind, cnt) in enumerate(script)]
    indexed = with_position(_catalog(spark, keys), catalog_order(), num_partitions=2)
    replayed = replay_sessions(indexed, spark.createDataFrame(requests, REQUESTS))
    got = {r["request_id"]: (r["fs"], r["pos"]) for r in replayed.collect()}
    assert got == _python_replay(n, requests)
    found = replayed.where(F.col("fs") == 0).where(F.col("row_nr") != F.col("pos") - 1).count()
    assert found == 0


def test_stored_positions_answer_alike_and_read_only_wanted_blocks(spark, tmp_path):
    indexed = with_position(_catalog(spark, [5, None, 3, 3, 1, 9, None, 2, 8, 7, 6, 4]), catalog_order())
    asked = [(1, 3), (2, -1), (3, 0), (4, None), (5, 99), (6, 3), (7, -12), (8, -13)]
    requests = spark.createDataFrame(asked, "request_id bigint, cnt bigint")
    store_positions(indexed, str(tmp_path / "all"), block_rows=3)
    stored = fetch_stored(spark, str(tmp_path / "all"), requests, block_rows=3)
    assert sorted(map(str, stored.collect())) == sorted(map(str, fetch_absolute(indexed, requests).collect()))
    scans = [line for line in stored._jdf.queryExecution().toString().splitlines() if "FileScan" in line and "block#" in line]
    assert scans and all("dynamicpruning" in line for line in scans)
    store_positions(indexed.where("false"), str(tmp_path / "none"))
    assert {r["fs"] for r in fetch_stored(spark, str(tmp_path / "none"), requests).collect()} == {-1}

"""Parent-child walks, closures, level columns and rollups on small trees,
checked against a plain Python walk."""

from __future__ import annotations


from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cubeforge.operators import hierarchy as tree
from cubeforge.operators.branches import branch_ranges, branch_totals
from cubeforge.plans import hierarchy
from cubeforge.operators.hierarchy import (
    classify_unreached,
    closure,
    flatten_levels,
    rollup_to_level,
    walk_from_roots,
)
from cubeforge.session import cut_lineage

TREE = [(1, None, 100), (2, 1, 10), (3, 1, None), (4, 2, 1), (5, 4, 2), (6, 6, 50), (7, 6, 5)]
SCHEMA = "key bigint, parent bigint, amount int"


def _python_walk(rows):
    parent = {k: p for k, p, *_ in rows}
    reached, unreached = {}, {}
    for k in parent:
        chain, seen, cur = [k], {k}, k
        while True:
            p = parent[cur]
            if p is None or p == cur:
                reached[k] = list(reversed(chain))
                break
            if p not in parent:
                unreached[k] = ("orphan", p)
                break
            if p in seen:
                unreached[k] = ("cycle", None)
                break
            chain.append(p)
            seen.add(p)
            cur = p
    return reached, unreached


def test_levels_paths_and_level2_totals(spark):
    nodes = spark.createDataFrame(TREE, SCHEMA)
    reached = walk_from_roots(nodes, "key", "parent")
    paths = {r["key"]: list(r["path"]) for r in reached.collect()}
    assert paths == {1: [1], 2: [1, 2], 3: [1, 3], 4: [1, 2, 4], 5: [1, 2, 4, 5], 6: [6], 7: [6, 7]}
    flat = flatten_levels(reached, "key", 4)
    per_node = nodes.groupBy("key").agg(F.sum("amount").alias("amount"))
    totals = rollup_to_level(per_node, "key", flat, 2, [("amount", "bigint")])
    got = {r["level_02"]: r["amount"] for r in totals.collect()}
    assert got == {2: 13, 3: None, 7: 5}


def test_closure_distances(spark):
    reached = walk_from_roots(spark.createDataFrame(TREE, SCHEMA), "key", "parent")
    rows = {(r["key"], r["ancestor_key"]): (r["distance"], r["level"]) for r in closure(reached, "key").collect()}
    assert rows[(5, 1)] == (3, 4)
    assert rows[(5, 5)] == (0, 4)
    assert rows[(6, 6)] == (0, 1)
    assert len(rows) == 1 + 2 + 2 + 3 + 4 + 1 + 2


def test_orphans_and_cycles_are_reported_not_walked(spark):
    # Node 8 hangs under a missing parent; 10 and 11 form a loop that 12 leads into.
    rows = TREE + [(8, 99, 1), (9, 8, 1), (10, 11, 1), (11, 10, 1), (12, 10, 1)]
    nodes = spark.createDataFrame(rows, SCHEMA)
    reached = walk_from_roots(nodes, "key", "parent")
    assert {r["key"] for r in reached.collect()} == {1, 2, 3, 4, 5, 6, 7}
    found = {r["key"]: (r["reason"], r["missing_key"]) for r in
             classify_unreached(nodes, reached, "key", "parent").collect()}
    assert found == {8: ("orphan", 99), 9: ("orphan", 99), 10: ("cycle", None), 11: ("cycle", None),
                     12: ("cycle", None)}


def test_a_long_chain_takes_few_steps(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(tree, "cut_lineage", lambda df: steps.append(1) or cut_lineage(df))
    nodes = spark.range(1, 1001).select(F.col("id").alias("key"), F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"))
    reached = tree.walk_from_roots(nodes, "key", "parent")
    assert tuple(reached.agg(F.count("key"), F.max("level")).first()) == (1000, 1000)
    assert len(steps) <= 12


def test_too_deep_for_the_level_columns_fails(spark):
    chain = [(1, None, 1)] + [(k, k - 1, 1) for k in range(2, 6)]
    reached = walk_from_roots(spark.createDataFrame(chain, SCHEMA), "key", "parent")
    try:
        flatten_levels(reached, "key", 4)
    except ValueError:
        return
    raise AssertionError("a tree deeper than the level columns must fail")


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=25), min_size=1, max_size=25))
def test_random_forests_match_a_python_walk(spark, parents):
    # Node i points to parents[i]; values past the list are missing keys, and
    # a node pointing to itself is a root.
    n = len(parents)
    rows = [(i, None if p == n else p, 1) for i, p in enumerate(parents)]
    nodes = spark.createDataFrame(rows, SCHEMA)
    reached = walk_from_roots(nodes, "key", "parent")
    want_reached, want_unreached = _python_walk(rows)
    assert {r["key"]: list(r["path"]) for r in reached.collect()} == want_reached
    got = {r["key"]: (r["reason"], r["missing_key"]) for r in
           classify_unreached(nodes, reached, "key", "parent").collect()}
    assert got == want_unreached


def test_level2_jobs_take_trees_of_any_depth(spark, small_dir, tmp_path):
    # a made-up chain of eighteen employees
    chain = [(key, key - 1 or None) for key in range(1, 19)]
    source = spark.read.parquet(f"{small_dir}/employees.parquet")
    rows = spark.createDataFrame(chain, "employee_key bigint, parent_employee_key bigint")
    others = [F.lit("x").cast(source.schema[c].dataType).alias(c) for c in source.columns if c not in rows.columns
              and source.schema[c].dataType.typeName() == "string"]
    dates = [F.lit("2020-01-01").cast(source.schema[c].dataType).alias(c) for c in source.columns if c not in rows.columns
             and source.schema[c].dataType.typeName() != "string"]
    rows.select("*", *others, *dates).select(source.columns).write.parquet(str(tmp_path / "employees.parquet"))
    found = hierarchy.employee_level2_members(spark, str(tmp_path)).collect()
    assert [(r.employee_key, r.root_key, r.subtree_size) for r in found] == [(2, 1, 17)]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 14)), st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=14))
def test_branch_sums_and_ranges_equal_a_walk(spark, drawn):
    rows = [(k, p, amount) for k, (p, amount) in enumerate(drawn)]
    paths, _ = _python_walk(rows)
    nodes = spark.createDataFrame(rows, SCHEMA)
    reached = cut_lineage(walk_from_roots(nodes, "key", "parent"))
    below = {k: [n for n in paths if k in paths[n]] for k in paths}
    sums = {r["key"]: r["amount"] for r in branch_totals(reached, "key", nodes, [("amount", "bigint")]).collect()}
    values = {k: [drawn[n][1] for n in below[k] if drawn[n][1] is not None] for k in paths}
    assert sums == {k: sum(v) if v else None for k, v in values.items()}
    placed = {r["key"]: r for r in branch_ranges(reached, "key").collect()}
    assert sorted(r["place"] for r in placed.values()) == list(range(1, len(paths) + 1))
    for k, r in placed.items():
        assert sorted(n for n in placed if r["place"] <= placed[n]["place"] <= r["last_place"]) == sorted(below[k])


def test_subtree_sales_need_no_closure(spark, medium_dir):
    sales = hierarchy.employee_subtree_sales(spark, medium_dir)
    assert "explode" not in sales._jdf.queryExecution().toString()
    level2 = hierarchy.level2_rollup(spark, medium_dir)
    assert sorted(map(str, sales.where("level = 2").select(*level2.columns).collect())) == sorted(map(str, level2.collect()))

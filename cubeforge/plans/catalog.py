"""Jobs over the object catalog: positions, fetches, constraints and edits.

The catalog is read by position (the set-based form of scrollable cursors)
and changed by sessions that read a row first and write later.  ``row_nr`` is
meant to be the key but is NULL or repeated on a few rows; the jobs keep
such rows and never change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeforge.functions.text import append_suffix, fold_key
from cubeforge.operators.constraints import key_violations, not_null_violations, value_misfits
from cubeforge.operators.edits import apply_judged_edits, judge_edits, update_at, update_where
from cubeforge.operators.positions import (
    answer_relative,
    fetch_page,
    fetch_stored,
    first_rows,
    replay_sessions,
    session_end_positions,
    store_positions,
    with_position,
)
from cubeforge.session import new_output_dir
from cubeforge.sources.tables import load_table

CATALOG_COLUMNS = ["row_nr", "obj_name", "col_name", "data_type", "obj_type", "is_nullable"]
LOOKUP_ROW = 1
UPDATE_ROW = 1
UPDATE_POSITIONS = (1, 60, 70)
FIRST_PAGE = 100
NEXT_PAGE = 50
PRIOR_PAGE = 30
CATALOG_BLOCK = 100_000


def catalog_order():
    """Key order of the catalog: ``row_nr`` with NULLs last, then the other
    columns, strings by code point with NULLs first, then ``is_nullable``
    (NULL, false, true)."""
    return [
        F.col("row_nr").asc_nulls_last(),
        F.col("obj_name").asc_nulls_first(),
        F.col("col_name").asc_nulls_first(),
        F.col("data_type").asc_nulls_first(),
        F.col("obj_type").asc_nulls_first(),
        F.col("is_nullable").asc_nulls_first(),
    ]


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "catalog_columns")


def _indexed(spark: SparkSession, folder: str) -> DataFrame:
    return with_position(_catalog(spark, folder), catalog_order())


def _write_and_read(df: DataFrame, job: str) -> DataFrame:
    spark = df.sparkSession
    path = new_output_dir(spark, job)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def catalog_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog row numbered 1..n in key order (opening a scrollable
    cursor over the catalog)."""
    return _indexed(spark, folder).select("pos", *CATALOG_COLUMNS)


def catalog_first_page(spark: SparkSession, folder: str, size: int = FIRST_PAGE) -> DataFrame:
    """The first ``size`` catalog rows in key order, as a top-k."""
    return first_rows(_catalog(spark, folder), catalog_order(), size).select("pos", *CATALOG_COLUMNS)


def catalog_point_lookup(spark: SparkSession, folder: str, row_nr: int = LOOKUP_ROW) -> DataFrame:
    """The rows with one key value, projected as a fetch returns them.  The
    equality filter reaches the Parquet scan."""
    return _catalog(spark, folder).where(F.col("row_nr") == row_nr).select(
        "row_nr", "obj_name", "col_name", "obj_type", F.col("is_nullable").alias("is_null")
    )


def catalog_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """The ``row_nr`` values that stop it from being the primary key."""
    return key_violations(_catalog(spark, folder), ["row_nr"])


def catalog_not_null_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog column, the rows a NOT NULL constraint would reject."""
    return not_null_violations(_catalog(spark, folder), CATALOG_COLUMNS)


def update_where_row(spark: SparkSession, folder: str, row_nr: int = UPDATE_ROW) -> DataFrame:
    """Append '?' to ``data_type`` on the rows with ``row_nr``; write the
    whole new table to a new location and return it."""
    catalog = _catalog(spark, folder)
    changed = update_where(catalog, F.col("row_nr") == row_nr, {"data_type": append_suffix("data_type", "?")})
    return _write_and_read(changed, "update_where_row").select(*CATALOG_COLUMNS)


def update_at_positions(spark: SparkSession, folder: str, positions=UPDATE_POSITIONS) -> DataFrame:
    """Append '!' to ``data_type`` on the rows at the given cursor positions;
    write the positioned table to a new location and return it."""
    changed = update_at(_indexed(spark, folder), list(positions), {"data_type": append_suffix("data_type", "!")})
    return _write_and_read(changed, "update_at_positions").select("pos", *CATALOG_COLUMNS)


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "fetch_requests")


def fetch_absolute_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every ABSOLUTE request answered on its own; negative positions count
    from the end.  The catalog is numbered and stored once; fetches read only the blocks
    that hold a row they ask for."""
    requests = _requests(spark, folder).where(fold_key("fetch_kind") == "absolute")
    index = new_output_dir(spark, "catalog_index")
    store_positions(_indexed(spark, folder), index, CATALOG_BLOCK)
    return fetch_stored(spark, index, requests, block_rows=CATALOG_BLOCK)


def catalog_type_check(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog values too large or too long for the types a fetch reads them into."""
    name = ("sysname", 128)
    texts = {"obj_name": name, "col_name": name, "data_type": name, "obj_type": ("varchar(2)", 2)}
    types = {column: (dtype, F.length(column) <= size) for column, (dtype, size) in texts.items()}
    whole = ("int", F.col("row_nr").between(-(1 << 31), (1 << 31) - 1))
    return value_misfits(_catalog(spark, folder), "row_nr", {"row_nr": whole} | types)


def fetch_session_relative_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every relative fetch with the position its session held before it
    (``anchor``) and what it returns."""
    return answer_relative(_indexed(spark, folder), _requests(spark, folder))


def fetch_session_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Every scripted cursor session replayed: what each fetch returns."""
    return replay_sessions(_indexed(spark, folder), _requests(spark, folder))


def fetch_session_next_page(spark: SparkSession, folder: str, size: int = NEXT_PAGE) -> DataFrame:
    """Per session, the up to ``size`` rows after the position it ends on."""
    indexed = _indexed(spark, folder)
    ends = session_end_positions(replay_sessions(indexed, _requests(spark, folder)))
    return fetch_page(indexed, ends, size, ["session_id"])


def fetch_session_prior_page(spark: SparkSession, folder: str, size: int = PRIOR_PAGE) -> DataFrame:
    """Per session, the up to ``size`` rows before the position it ends on,
    nearest first (``step`` 1 is the row just before)."""
    indexed = _indexed(spark, folder)
    ends = session_end_positions(replay_sessions(indexed, _requests(spark, folder)))
    return fetch_page(indexed, ends, size, ["session_id"], direction=-1)


def _judged(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    catalog = _catalog(spark, folder)
    edits = load_table(spark, folder, "catalog_edits")
    return catalog, judge_edits(catalog, edits)


def optimistic_edit_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the sessions' edits optimistically; write the edited catalog and
    return, per edit, its outcome and the value before and after."""
    catalog, judged = _judged(spark, folder)
    judged = _write_and_read(judged, "edit_outcomes")
    apply_judged_edits(catalog, judged).write.mode("overwrite").parquet(new_output_dir(spark, "catalog_edited"))
    return judged.select("edit_id", "row_nr", "outcome", "before", "after")


def catalog_after_edits(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog as it stands after every optimistic edit was judged."""
    catalog, judged = _judged(spark, folder)
    return apply_judged_edits(catalog, judged)


def edit_conflicts_by_session(spark: SparkSession, folder: str) -> DataFrame:
    """Per editing session, how its edits came out."""
    _, judged = _judged(spark, folder)

    def count(outcome: str):
        return F.count_if(F.col("outcome") == outcome).cast("bigint").alias(
            {"conflict": "conflicts"}.get(outcome, outcome)
        )

    return judged.groupBy("session_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("edits"),
        count("applied"), count("conflict"), count("missing"), count("ambiguous"),
    )

"""Set-based table changes: updates by condition or position, and edits by
competing sessions checked optimistically.

Each change returns a new DataFrame; jobs write it to a new location.
Assignments read the old row, as in SQL ``UPDATE``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeforge.functions.text import fold_key
from cubeforge.operators.positions import carry_last, with_position
from cubeforge.session import cut_lineage


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE df SET col = expr WHERE condition``: every row is kept; the
    assigned columns change where ``condition`` is true."""
    return df.withColumns(
        {name: F.when(condition, value).otherwise(F.col(name)) for name, value in assignments.items()}
    )


def update_at(indexed: DataFrame, positions: Sequence[int] | DataFrame,
              assignments: Mapping[str, Column]) -> DataFrame:
    """Update the rows of a positioned table at the given positions.

    Repeated positions count once; positions outside the table are ignored.
    A short list of positions becomes an ``IN`` predicate; a DataFrame of
    positions (column ``pos``) is joined.
    """
    if isinstance(positions, DataFrame):
        marks = positions.select("pos").distinct().withColumn("_hit", F.lit(True))
        joined = indexed.join(marks, "pos", "left")
        hit = F.coalesce(F.col("_hit"), F.lit(False))
        return update_where(joined, hit, assignments).drop("_hit")
    wanted = sorted({int(p) for p in positions})
    return update_where(indexed, F.col("pos").isin(wanted), assignments)


# --- optimistic edits -----------------------------------------------------------------

def _applied_positions(ordered: DataFrame, key: str, num_partitions: int | None) -> DataFrame:
    """``pos`` of the edits that apply, among edits in commit order per key.

    The first edit that read the starting value applies; after an applied update,
    the next one to apply is the first later edit that read its new value.
    Those links are found for all edits at once, then followed from the first
    edit on in steps that double in length.
    """
    able = ordered.where(F.col("kind").isin("update", "delete"))
    first = able.where(F.col("read_data_type").eqNullSafe(F.col("start_value"))).groupBy(key).agg(
        F.min("pos").alias("pos")
    )
    reads = able.select(key, F.col("read_data_type").alias("_text"), "pos", F.lit(True).alias("_reads"))
    leaves = able.where("kind = 'update'").select(
        key, F.col("new_data_type").alias("_text"), "pos", F.lit(False).alias("_reads")
    )
    reader = F.struct(F.col(key).alias("key"), F.col("_text").alias("text"), F.col("pos").alias("pos"))
    links = carry_last(
        reads.unionByName(leaves), [F.col(key), F.col("_text"), F.col("pos").desc(), F.col("_reads")],
        F.when(F.col("_reads"), reader), "_later", num_partitions,
    ).where(
        ~F.col("_reads") & (F.col("_later.key") == F.col(key)) & F.col("_later.text").eqNullSafe(F.col("_text"))
    )
    jumps = cut_lineage(links.select(F.col("pos").alias("_from"), F.col("_later.pos").alias("_to")))
    applied = newest = cut_lineage(first.select("pos"))
    while not newest.isEmpty():
        newest = cut_lineage(applied.join(jumps, F.col("pos") == F.col("_from")).select(F.col("_to").alias("pos")))
        applied = applied.unionByName(newest)
        onward = jumps.select(F.col("_from").alias("_via"), F.col("_to").alias("_end"))
        jumps = cut_lineage(
            jumps.join(onward, F.col("_to") == F.col("_via")).select("_from", F.col("_end").alias("_to"))
        )
    return applied


def judge_edits(table: DataFrame, edits: DataFrame, key: str = "row_nr", value: str = "data_type",
                num_partitions: int | None = None) -> DataFrame:
    """Judge read-then-write edits optimistically, in commit order per key.

    Each edit of a key is judged against the rows with that key as left by
    the earlier applied edits: ``missing`` if there is none, ``ambiguous`` if
    there are several, ``conflict`` if the row's ``value`` differs from what
    the session read (two NULLs are equal), else ``applied`` (an update sets
    the value, a delete removes the row).

    Plan: the starting state of each key is one aggregation of ``table``.
    Edits of a key with no row or several rows at the start can change
    nothing, so they are answered by column expressions.  The others are put in
    commit order, the applied ones are found, and every edit is told what the
    last applied one before it left.  All of that works on ranges of edits, so a
    row edited very often is spread over many tasks.
    """
    start = (
        table.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("start_rows"), F.max(value).alias("start_value"))
    )
    joined = edits.select(
        "edit_id", "session_id", key, fold_key("edit_kind").alias("kind"),
        "read_data_type", "new_data_type", "committed_at",
    ).join(start, key, "left")
    single = F.coalesce(F.col("start_rows"), F.lit(0)) == 1
    fixed = joined.where(~single).select(
        "edit_id", "session_id", key, "kind", "committed_at",
        F.when(F.coalesce(F.col("start_rows"), F.lit(0)) == 0, F.lit("missing"))
        .otherwise(F.lit("ambiguous")).alias("outcome"),
        F.lit(None).cast("string").alias("before"),
        F.lit(None).cast("string").alias("after"),
    )
    ordered = with_position(
        joined.where(single), [F.col(key), F.col("committed_at"), F.col("edit_id")], num_partitions
    )
    applied = _applied_positions(ordered, key, num_partitions).withColumn("_applied", F.lit(True))
    marked = ordered.join(applied, "pos", "left").withColumn("_applied", F.coalesce("_applied", F.lit(False)))
    left = F.when(F.col("kind") == "update", F.col("new_data_type"))
    change = F.struct(F.col(key).alias("key"), F.col("kind").alias("kind"), left.alias("text"))
    known = carry_last(marked, [F.col("pos")], F.when(F.col("_applied"), change), "_last", num_partitions)
    changed = F.coalesce(F.col("_last.key") == F.col(key), F.lit(False))
    gone = changed & (F.col("_last.kind") == "delete")
    before = F.when(changed, F.col("_last.text")).otherwise(F.col("start_value"))
    judged = known.select(
        "edit_id", "session_id", key, "kind", "committed_at",
        F.when(F.col("_applied"), "applied").when(gone, "missing").otherwise("conflict").alias("outcome"),
        before.alias("before"),
        F.when(F.col("_applied"), left).otherwise(before).alias("after"),
    )
    return judged.unionByName(fixed)


def apply_judged_edits(table: DataFrame, judged: DataFrame, key: str = "row_nr",
                       value: str = "data_type") -> DataFrame:
    """The table after the applied edits: rows removed by applied deletes are
    gone, and ``value`` is what the last applied update of the key left.
    Rows whose key is NULL or repeated are never changed."""
    final = (
        judged.where(F.col("outcome") == "applied")
        .groupBy(key)
        .agg(F.max_by(F.struct("kind", "after"), F.struct("committed_at", "edit_id")).alias("_last"))
        .select(F.col(key).alias("_k"), F.col("_last.kind").alias("_kind"), F.col("_last.after").alias("_after"))
    )
    joined = table.join(final, F.col(key) == F.col("_k"), "left")
    kept = joined.where(F.col("_kind").isNull() | (F.col("_kind") != "delete"))
    return kept.withColumn(
        value, F.when(F.col("_kind") == "update", F.col("_after")).otherwise(F.col(value))
    ).select(*table.columns)

"""Positional access: numbering rows and answering fetches in bulk.

Opening a scrollable cursor becomes :func:`with_position`, a dense 1-based
``pos`` in a given order.  Fetches become joins: a table of requests is
answered in one pass, with no cursor state and no round trip per row.
A fetch outside ``1..n`` reports ``fs = -1`` and NULL row columns.

Scale notes.  A global ``row_number`` would move every row into one task.
:func:`with_position` instead range-partitions on the sort key (Spark samples
the boundaries), sorts each partition, records each row's partition and rank
inside it, materialises that in the shared checkpoint folder, and adds the
running total of the partition sizes: a table of one row per partition,
broadcast.  A unique per-row tie-breaker is appended to the sort key so that
even a third of the table sharing one key is spread over many partitions.

Replaying cursor sessions is a sequential fold per session, but every fetch
is a *clamped shift* ``p -> min(max(p + a, lo), hi)``, and such functions
compose into functions of the same form.  The positions after each step are
therefore a prefix scan, computed by pointer doubling in ``log2(longest
session)`` self-joins, so a very long session is spread over the cluster
like any other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubeforge.functions.text import fold_key
from cubeforge.session import cut_lineage

# Columns a fetch returns from the catalog: is_nullable is shown as is_null.
FETCH_COLUMNS = ["row_nr", "obj_name", "col_name", "obj_type", "is_null"]

# Consecutive positions stored in one folder.
BLOCK_ROWS = 1_000_000

# Stand-in for an unbounded clamp limit; far beyond any position.
_UNBOUNDED = 1 << 60


def _partition_count(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_position(df: DataFrame, order_by: Sequence[Column], num_partitions: int | None = None,
                  column: str = "pos") -> DataFrame:
    """Add a dense 1-based ``column`` following ``order_by``.

    Rows equal in every ``order_by`` key are numbered in an arbitrary but
    fixed order.  The result is materialised (checkpointed), like a cursor's
    snapshot: positions do not change when the source later does.
    """
    parts = _partition_count(df, num_partitions)
    order = list(order_by) + [F.col("_tie").asc()]
    ranged = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    ranged = cut_lineage(ranged)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    rank_in_part = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(column, (F.col("_offset") + rank_in_part + 1).cast("bigint"))
        .drop("_tie", "_part", "_row", "_offset")
    )


def carry_last(df: DataFrame, order_by: Sequence[Column], value: Column, column: str,
               num_partitions: int | None = None) -> DataFrame:
    """Add ``column``: the last ``value`` that is not NULL among the rows before,
    in the order of ``order_by``.

    As in :func:`with_position`, each range of rows is searched by itself, and
    one row per range carries the last value on to the ranges after it.
    """
    ranged = cut_lineage(
        df.withColumn("_value", value)
        .repartitionByRange(_partition_count(df, num_partitions), *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    ends = ranged.groupBy("_part").agg(
        F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col("_row"))).alias("_end")
    )
    parts_before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_part", F.last("_end", ignorenulls=True).over(parts_before).alias("_carried"))
    rows_before = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_own", F.last("_value", ignorenulls=True).over(rows_before))
        .join(F.broadcast(carried), "_part")
        .withColumn(column, F.coalesce("_own", "_carried"))
        .drop("_value", "_part", "_row", "_own", "_carried")
    )


def running_totals(df: DataFrame, order_by: Sequence[Column], totals: dict[str, str],
                   num_partitions: int | None = None) -> DataFrame:
    """Add running totals, the row itself included, in the order of ``order_by``;
    ``totals`` names the new column for each summed one.

    Each range of rows is summed by itself, and one row per range carries its total on
    to the ranges after it.
    """
    ranged = cut_lineage(
        df.repartitionByRange(_partition_count(df, num_partitions), *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    parts_before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy("_part").agg(*[F.sum(c).alias(f"_all_{c}") for c in totals]).select(
        "_part", *[F.coalesce(F.sum(f"_all_{c}").over(parts_before), F.lit(0)).alias(f"_before_{c}") for c in totals]
    )
    rows_so_far = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.select("*", *[F.sum(c).over(rows_so_far).alias(name) for c, name in totals.items()])
        .join(F.broadcast(carried), "_part")
        .withColumns({name: F.col(name) + F.col(f"_before_{c}") for c, name in totals.items()})
        .drop("_part", "_row", *[f"_before_{c}" for c in totals])
    )


def row_count(df: DataFrame) -> Column:
    """The number of rows of ``df`` as a scalar subquery column."""
    return df.agg(F.count(F.lit(1))).scalar()


def fetch_projection(indexed: DataFrame) -> DataFrame:
    """The columns a fetch returns, keyed by ``pos``."""
    return indexed.select(
        "pos", "row_nr", "obj_name", "col_name", "obj_type", F.col("is_nullable").alias("is_null")
    )


def fetch_status(found: Column) -> Column:
    """``@@FETCH_STATUS``: 0 when the fetch found a row, else -1."""
    return F.when(found, F.lit(0)).otherwise(F.lit(-1)).cast("int")


def absolute_target(cnt: Column, total: Column) -> Column:
    """Position an absolute fetch asks for: ``cnt`` when positive, counted
    from the end when negative, NULL for 0 or NULL."""
    return F.when(cnt > 0, cnt).when(cnt < 0, total + 1 + cnt).cast("bigint")


def fetch_at(requests: DataFrame, target: Column, indexed: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Answer each request with the row at ``target``: one left join."""
    rows = fetch_projection(indexed).withColumnRenamed("pos", "_found_pos")
    asked = requests.select(*keep, target.alias("_target"))
    joined = asked.join(rows, F.col("_target") == F.col("_found_pos"), "left")
    return joined.select(
        *keep,
        fetch_status(F.col("_found_pos").isNotNull()).alias("fs"),
        F.col("_found_pos").alias("pos"),
        *FETCH_COLUMNS,
    )


def fetch_absolute(indexed: DataFrame, requests: DataFrame, keep: Sequence[str] = ("request_id",)) -> DataFrame:
    """Answer absolute fetches (``cnt`` column) independently of each other."""
    total = row_count(indexed)
    return fetch_at(requests, absolute_target(F.col("cnt"), total), indexed, list(keep))


def fetch_relative(indexed: DataFrame, requests: DataFrame, keep: Sequence[str] = ("request_id",)) -> DataFrame:
    """Answer fetches ``cnt`` rows away from each request's ``anchor``."""
    return fetch_at(requests, (F.col("anchor") + F.col("cnt")).cast("bigint"), indexed, list(keep))


def store_positions(indexed: DataFrame, path: str, block_rows: int = BLOCK_ROWS) -> None:
    """Store a numbered table (:func:`with_position`) at ``path`` as blocks of
    ``block_rows`` consecutive positions, one folder each, beside the number of rows in
    each block.  Numbering it again takes a sort of the table; reading it does not."""
    block = F.floor((F.col("pos") - 1) / block_rows).alias("block")
    rows = indexed.select("*", block)
    rows.repartitionByRange("pos").sortWithinPartitions("pos").write.partitionBy("block").parquet(f"{path}/rows")
    rows.where("false").write.parquet(f"{path}/columns")  # a table without rows leaves no file that names them
    indexed.groupBy(block).agg(F.count(F.lit(1)).alias("rows")).coalesce(1).write.parquet(f"{path}/blocks")


def fetch_stored(spark: SparkSession, path: str, requests: DataFrame, keep: Sequence[str] = ("request_id",),
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Answer absolute fetches as :func:`fetch_absolute` does, from a table stored by
    :func:`store_positions` with the same ``block_rows``.  Only blocks that hold a wanted
    position are read."""
    total = spark.read.parquet(f"{path}/blocks").agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    target = absolute_target(F.col("cnt"), F.lit(total))
    wanted = requests.select(target.alias("_pos")).where(F.col("_pos").between(1, total)).distinct().select(
        "_pos", F.floor((F.col("_pos") - 1) / block_rows).alias("_block")
    )
    stored = spark.read.schema(spark.read.parquet(f"{path}/columns").schema).parquet(f"{path}/rows")
    found = stored.join(wanted, (F.col("block") == F.col("_block")) & (F.col("pos") == F.col("_pos")), "left_semi")
    return fetch_at(requests, target, found, list(keep))


def fetch_page(indexed: DataFrame, anchors: DataFrame, size: int, keep: Sequence[str],
               direction: int = 1) -> DataFrame:
    """The up to ``size`` rows after (``direction=1``) or before (``-1``)
    each anchor ``pos``; one output row per existing position, with its
    ``step`` (1..size)."""
    steps = anchors.select(*keep, "anchor", F.explode(F.sequence(F.lit(1), F.lit(size))).alias("step"))
    wanted = steps.withColumn("_target", (F.col("anchor") + F.col("step") * direction).cast("bigint"))
    rows = fetch_projection(indexed).withColumnRenamed("pos", "_found_pos")
    return wanted.join(rows, F.col("_target") == F.col("_found_pos"), "inner").select(
        *keep, F.col("step").cast("int").alias("step"), F.col("_found_pos").alias("pos"), *FETCH_COLUMNS
    )


# --- session replay ----------------------------------------------------------------

def _step_function(kind: Column, cnt: Column, total: Column) -> tuple[Column, Column, Column, Column]:
    """(a, lo, hi, known) of one fetch as a clamped shift of the position.

    Targets outside ``1..n`` leave the cursor before the first row (0) or
    after the last (n+1), so every known fetch clamps to ``[0, n+1]``.
    Shifts are bounded to ``n+2`` either way, which changes no result and
    keeps composed shifts far from overflow.
    """
    edge = total + 1
    bound = total + 2
    shift = F.least(F.greatest(cnt, -bound), bound)
    absolute = F.least(F.greatest(F.coalesce(absolute_target(cnt, total), F.lit(0)), F.lit(0)), edge)
    cases = [
        (kind == "next", F.lit(1), F.lit(0), edge),
        (kind == "prior", F.lit(-1), F.lit(0), edge),
        ((kind == "relative") & cnt.isNotNull(), shift, F.lit(0), edge),
        (kind == "first", F.lit(0), F.least(F.lit(1), edge), F.least(F.lit(1), edge)),
        (kind == "last", F.lit(0), total, total),
        ((kind == "absolute") & cnt.isNotNull(), F.lit(0), absolute, absolute),
    ]
    a = F.lit(0)
    lo = F.lit(-_UNBOUNDED)
    hi = F.lit(_UNBOUNDED)
    known = F.lit(False)
    for condition, ca, clo, chi in reversed(cases):
        a = F.when(condition, ca).otherwise(a)
        lo = F.when(condition, clo).otherwise(lo)
        hi = F.when(condition, chi).otherwise(hi)
        known = F.when(condition, F.lit(True)).otherwise(known)
    return a.cast("bigint"), lo.cast("bigint"), hi.cast("bigint"), known


def _clamp(x: Column, lo: Column, hi: Column) -> Column:
    return F.least(F.greatest(x, lo), hi)


def replay_positions(requests: DataFrame, total: Column, session: str = "session_id",
                     order: Sequence[str] = ("step_no", "request_id")) -> DataFrame:
    """The cursor position after every request of every session.

    Sessions start at position 0 and run their requests in ``order``.
    Returns the request columns plus ``step`` (1-based within the session),
    ``pos_after`` and ``fs``.  An unknown fetch kind keeps the position and
    reports ``fs = -1``.
    """
    numbered = with_position(requests, [F.col(session).asc()] + [F.col(c).asc() for c in order], column="_gpos")
    starts = numbered.groupBy(session).agg(F.min("_gpos").alias("_start"))
    steps = numbered.join(starts, session).withColumn("step", F.col("_gpos") - F.col("_start") + 1)
    kind = fold_key("fetch_kind")
    a, lo, hi, known = _step_function(kind, F.col("cnt"), total)
    steps = steps.withColumn("_a", a).withColumn("_lo", lo).withColumn("_hi", hi).withColumn("_known", known)
    steps = cut_lineage(steps.drop("_gpos", "_start"))

    longest = steps.agg(F.max("step")).first()[0] or 0
    scan = steps.select(session, "step", "_a", "_lo", "_hi")
    distance = 1
    while distance < longest:
        earlier = scan.select(
            F.col(session).alias("_s"), (F.col("step") + distance).alias("_t"),
            F.col("_a").alias("_ea"), F.col("_lo").alias("_elo"), F.col("_hi").alias("_ehi"),
        )
        joined = scan.join(earlier, (F.col(session) == F.col("_s")) & (F.col("step") == F.col("_t")), "left")
        has_earlier = F.col("_s").isNotNull()
        # later o earlier: shift adds; the earlier bounds move by the later
        # shift and are clamped into the later bounds.
        scan = joined.select(
            session, "step",
            F.when(has_earlier, F.col("_ea") + F.col("_a")).otherwise(F.col("_a")).alias("_a"),
            F.when(has_earlier, _clamp(F.col("_elo") + F.col("_a"), F.col("_lo"), F.col("_hi")))
            .otherwise(F.col("_lo")).alias("_lo"),
            F.when(has_earlier, _clamp(F.col("_ehi") + F.col("_a"), F.col("_lo"), F.col("_hi")))
            .otherwise(F.col("_hi")).alias("_hi"),
        )
        scan = cut_lineage(scan)
        distance *= 2
    after = scan.select(session, "step", _clamp(F.col("_a"), F.col("_lo"), F.col("_hi")).alias("pos_after"))
    result = steps.join(after, [session, "step"]).drop("_a", "_lo", "_hi")
    in_range = (F.col("pos_after") >= 1) & (F.col("pos_after") <= total)
    return result.withColumn("fs", fetch_status(F.col("_known") & in_range)).drop("_known")


def replay_sessions(indexed: DataFrame, requests: DataFrame) -> DataFrame:
    """What every fetch of every scripted session returns, with its status.

    One row per request: ``request_id, session_id, step_no, fs, pos`` (the
    position after the step) and the fetched row's columns, NULL when
    ``fs = -1``.
    """
    total = row_count(indexed)
    positions = replay_positions(requests, total)
    rows = fetch_projection(indexed).withColumnRenamed("pos", "_found_pos")
    joined = positions.join(
        rows, (F.col("fs") == 0) & (F.col("pos_after") == F.col("_found_pos")), "left"
    )
    return joined.select(
        "request_id", "session_id", "step_no", "fs", F.col("pos_after").alias("pos"), *FETCH_COLUMNS
    )


def answer_relative(indexed: DataFrame, requests: DataFrame) -> DataFrame:
    """The relative fetches of scripted sessions, each with its ``anchor``: the
    position that all requests before it left its session on."""
    replayed = cut_lineage(replay_positions(requests, row_count(indexed)))
    before = replayed.select(
        F.col("session_id").alias("_session"), (F.col("step") + 1).alias("_next"), F.col("pos_after").alias("_anchor")
    )
    rows = fetch_projection(indexed).withColumnRenamed("pos", "_found_pos")
    return (
        replayed.where(fold_key("fetch_kind") == "relative")
        .join(before, (F.col("session_id") == F.col("_session")) & (F.col("step") == F.col("_next")), "left")
        .join(rows, (F.col("fs") == 0) & (F.col("pos_after") == F.col("_found_pos")), "left")
        .select(
            "request_id", "session_id", F.coalesce("_anchor", F.lit(0)).cast("bigint").alias("anchor"), "cnt", "fs",
            F.col("pos_after").alias("pos"), *FETCH_COLUMNS,
        )
    )


def session_end_positions(replayed: DataFrame) -> DataFrame:
    """The position each session ends on: that of its last request."""
    last = F.max_by(F.col("pos"), F.struct(F.col("step_no"), F.col("request_id")))
    return replayed.groupBy("session_id").agg(last.alias("anchor"))


def first_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order with their position.

    Planned as a top-k: no full sort and no full numbering of the table.
    """
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order_by)).cast("bigint"))

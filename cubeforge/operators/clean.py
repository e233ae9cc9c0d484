"""Loading raw order lines into the clean sales fact.

Raw extracts arrive with redelivered batches (exact repeats), revised lines
(the same key again with a later ``load_ts``), rows without an order date and
channels typed in other case or with blanks.  The load keeps, per line key
``(sales_order_number, line_number)``, the single distinct row with the latest
``load_ts``; a key whose latest version is ambiguous or invalid has no clean
line and lands in quarantine instead.

Plan shape: one hash aggregation on the line key resolves every key.  Each
raw row is reduced to its ``load_ts``, a 96-bit fingerprint of the whole row
and the few columns the fact keeps, so long comments never cross the
shuffle.  The aggregation keeps the greatest and the least fingerprint at the
latest ``load_ts`` (``max`` of ``(load_ts, fingerprint, kept columns)`` and
``min`` of ``(-load_ts, fingerprint)``); the two differ exactly when several
distinct rows share that ``load_ts``.  Both are algebraic aggregates, so
Spark combines them map-side before the shuffle: a line redelivered millions
of times costs one row per task, not one hot reducer.

The fingerprint hashes every column together with a NULL flag per column,
so rows that differ only in where a NULL sits get different fingerprints.
Two distinct rows of one key and one ``load_ts`` would have to collide on
both a 64-bit and a 32-bit hash to be taken for one row.

The struct-valued ``max``/``min`` run as a sort-based aggregate (their
buffers are not fixed-width), which still combines map-side.  A join of the
raw rows to their key's latest ``load_ts`` would allow hash aggregation but
would send every copy of a hot key to one reducer; the combining aggregate
keeps such a key at one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeforge.functions.calendar import semester_of
from cubeforge.functions.measures import channel_to_measure_group
from cubeforge.functions.text import fold_key
from cubeforge.sources.tables import validate_schema

LINE_KEY = ["sales_order_number", "line_number"]

CLEAN_COLUMNS = [
    "sales_order_number", "line_number", "measure_group", "order_date", "ship_date",
    "order_year", "order_semester", "product_key", "employee_key", "order_quantity",
    "sales_amount", "load_ts",
]


# Raw columns the clean fact keeps from a line's latest version as they are.
KEPT_COLUMNS = ["ship_date", "product_key", "employee_key", "order_quantity", "sales_amount"]


def _payload_columns(raw: DataFrame) -> list[str]:
    return [c for c in raw.columns if c not in LINE_KEY and c != "load_ts"]


def row_fingerprint(columns: list[str]) -> Column:
    """A 96-bit fingerprint of ``columns``: a 64-bit and a 32-bit hash over
    every value and its NULL flag."""
    parts = []
    for c in columns:
        parts += [F.col(c), F.col(c).isNull()]
    return F.struct(F.xxhash64(*parts).alias("h1"), F.hash(*parts).alias("h2"))


def is_valid_line(order_date: Column, channel: Column) -> Column:
    """A raw row is loadable if it has an order date and a known channel."""
    return order_date.isNotNull() & fold_key(channel).isin("internet", "reseller")


def line_versions(raw: DataFrame, extra: Sequence[str] = (), kept: Sequence[str] = KEPT_COLUMNS) -> DataFrame:
    """One row per line key with ``latest`` (struct of ``load_ts``, the row fingerprint
    ``fp``, channel, order date, ``kept`` and ``extra`` of the greatest row at the latest
    ``load_ts``) and ``lowest`` (the least fingerprint there).  Versions of several loads
    combine by ``max`` of the one and ``min`` of the other."""
    kept = ["channel", "order_date", *kept, *extra]
    # Reduced before the aggregation, whose map side sorts the rows it is given: the
    # fewer and flatter their columns, the less memory a task takes.
    fingerprint = row_fingerprint(_payload_columns(raw))
    rows = raw.select(*LINE_KEY, "load_ts", fingerprint["h1"].alias("h1"), fingerprint["h2"].alias("h2"), *kept)
    hi = F.max(F.struct("load_ts", "h1", "h2", *kept)).alias("hi")
    lo = F.min(F.struct((-F.unix_micros("load_ts")).alias("neg_ts"), "h1", "h2")).alias("lo")

    def with_fp(found: str, first: str, *rest: str) -> Column:
        fp = F.struct(F.col(f"{found}.h1"), F.col(f"{found}.h2")).alias("fp")
        return F.struct(F.col(f"{found}.{first}"), fp, *[F.col(f"{found}.{c}") for c in rest])

    return rows.groupBy(*LINE_KEY).agg(hi, lo).select(
        *LINE_KEY, with_fp("hi", "load_ts", *kept).alias("latest"), with_fp("lo", "neg_ts").alias("lowest")
    )


def resolve_line_versions(raw: DataFrame, extra: Sequence[str] = (), kept: Sequence[str] = KEPT_COLUMNS) -> DataFrame:
    """One row per line key with its latest version and whether it is usable.
    ``extra`` names further raw columns to keep, ``kept`` those of ``KEPT_COLUMNS`` needed.

    Columns: the key, ``latest`` (see :func:`line_versions`), ``ambiguous`` (several
    distinct rows share that ``load_ts``) and ``valid`` (the latest row has an order
    date and a known channel).
    """
    return line_versions(raw, extra, kept).select(
        *LINE_KEY,
        "latest",
        (F.col("latest.fp") != F.col("lowest.fp")).alias("ambiguous"),
        is_valid_line(F.col("latest.order_date"), F.col("latest.channel")).alias("valid"),
    )


def clean_from_resolved(resolved: DataFrame, extra: Sequence[str] = (), kept: Sequence[str] = KEPT_COLUMNS) -> DataFrame:
    """Clean lines from :func:`resolve_line_versions`, in the fact's columns."""
    order_date = F.col("latest.order_date")
    return resolved.where(~F.col("ambiguous") & F.col("valid")).select(
        *LINE_KEY,
        channel_to_measure_group(F.col("latest.channel")).alias("measure_group"),
        order_date.alias("order_date"),
        *[F.col(f"latest.{c}").alias(c) for c in kept if c == "ship_date"],
        F.year(order_date).alias("order_year"),
        semester_of(order_date).alias("order_semester"),
        *[F.col(f"latest.{c}").alias(c) for c in kept if c != "ship_date"],
        F.col("latest.load_ts").alias("load_ts"),
        *[F.col(f"latest.{c}").alias(c) for c in extra],
    )


def clean_order_lines(raw: DataFrame, extra: Sequence[str] = (), kept: Sequence[str] = KEPT_COLUMNS) -> DataFrame:
    """The clean sales fact: one row per line key whose latest version is
    unique and valid, with the raw columns in ``extra`` besides its own.  Lazy;
    nothing is written.

    A query that needs few of ``KEPT_COLUMNS`` names them in ``kept``: the rest are then
    neither sorted nor shuffled.  The lines are the same.
    """
    raw = validate_schema(raw, "order_lines")
    return clean_from_resolved(resolve_line_versions(raw, extra, kept), extra, kept)


def quarantine_order_lines(raw: DataFrame, resolved: DataFrame | None = None) -> DataFrame:
    """The distinct raw rows the clean load rejects, each with its reason.

    Only the rows at a rejected key's latest ``load_ts`` are listed; ``copies``
    counts the raw rows equal to each one.  Reasons are checked in order:
    ``no_order_date``, ``bad_channel``, ``ambiguous_version``.
    """
    raw = validate_schema(raw, "order_lines")
    if resolved is None:
        resolved = resolve_line_versions(raw)
    rejected = resolved.where(F.col("ambiguous") | ~F.col("valid")).select(
        *[F.col(k).alias(f"_r_{k}") for k in LINE_KEY], F.col("latest.load_ts").alias("_r_load_ts")
    )
    reported = [*LINE_KEY, "load_ts", "channel", "order_date"]
    candidates = raw.select(*reported, row_fingerprint(_payload_columns(raw)).alias("_row")).join(
        rejected,
        [F.col(k) == F.col(f"_r_{k}") for k in LINE_KEY + ["load_ts"]],
        "left_semi",
    )
    distinct_rows = candidates.groupBy(*reported, "_row").agg(F.count(F.lit(1)).alias("copies"))
    reason = (
        F.when(F.col("order_date").isNull(), F.lit("no_order_date"))
        .when(~fold_key("channel").isin("internet", "reseller"), F.lit("bad_channel"))
        .otherwise(F.lit("ambiguous_version"))
    )
    return distinct_rows.select(
        *LINE_KEY, "load_ts", "channel", "order_date", reason.alias("reason"), "copies"
    )


def write_clean_lines(clean: DataFrame, clean_path: str) -> None:
    """Write clean lines partitioned by measure group and order year,
    replacing what is there."""
    # The rebalance hint lets adaptive execution split a large partition over
    # several writers and merge small ones, instead of one task per partition.
    (
        clean.hint("rebalance", "measure_group", "order_year")
        .write.mode("overwrite")
        .partitionBy("measure_group", "order_year")
        .parquet(clean_path)
    )


def _slice_of(value: Column, bounds: list | None) -> Column:
    """How many of the ``bounds`` are below ``value``; NULL is below all."""
    return F.size(F.filter(F.lit(bounds), lambda bound: bound < value)) if bounds else F.lit(0)


def _interleaved(places: Sequence[Column], bits: int) -> Column:
    """One number from several of ``bits`` bits each, the highest bits of all first, so
    that neighbours in it are near each other in every one of them."""
    parts = []
    for bit in range(bits):
        for at, place in enumerate(places):
            parts.append(F.shiftleft(F.shiftright(place, bit).bitwiseAND(F.lit(1)), bit * len(places) + at))
    return reduce(lambda a, b: a.bitwiseOR(b), parts)


def write_clustered(rows: DataFrame, path: str, partition_by: Sequence[str], cluster_by: Sequence[str],
                    bits: int = 3, files: int | None = None) -> None:
    """Write ``rows`` partitioned by some columns and clustered by others, so that the
    value ranges in the files' footers tell most files apart.

    Each clustering column is cut into ``2 ** bits`` slices of about as many rows, and
    rows are sorted by tiles of slices, not by one column after the other.  A file then
    covers a short range of every clustering column, and a filter on any of them skips
    most files of a partition.  A value on very many rows is spread over several files.
    ``files`` is the number of tasks that write; by default it follows the data's size.
    """
    shares = [place / 2 ** bits for place in range(1, 2 ** bits)]
    bounds = rows.agg(*[F.percentile_approx(c, shares, 1000).alias(c) for c in cluster_by]).first()  # a few numbers
    places = [_slice_of(F.col(c), bounds[c]) for c in cluster_by]
    order = [*partition_by, "_tile", *cluster_by, "_spread"]
    tiled = rows.withColumn("_tile", _interleaved(places, bits)).withColumn("_spread", F.xxhash64(*rows.columns))
    ranged = tiled.repartitionByRange(files, *order) if files else tiled.repartitionByRange(*order)
    (
        ranged.sortWithinPartitions(*order).drop("_tile", "_spread")
        .write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    )


def load_order_lines(raw: DataFrame, clean_path: str, quarantine_path: str | None) -> tuple[DataFrame, DataFrame | None]:
    """Run the load: write the clean fact partitioned by measure group and
    order year, and the rejected rows to quarantine (skipped when
    ``quarantine_path`` is None).

    The per-key resolution feeds both writes, so it is persisted (memory
    and disk) for their duration instead of being computed twice.  Both
    writes overwrite their target, so a rerun over the same input gives the
    same tables.  Returns the two tables as read back from storage.
    """
    raw = validate_schema(raw, "order_lines")
    spark = raw.sparkSession
    resolved = resolve_line_versions(raw)
    if quarantine_path is None:
        write_clean_lines(clean_from_resolved(resolved), clean_path)
        return read_clean_lines(spark, clean_path), None
    resolved = resolved.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_clean_lines(clean_from_resolved(resolved), clean_path)
        quarantine_order_lines(raw, resolved).write.mode("overwrite").parquet(quarantine_path)
    finally:
        resolved.unpersist()
    return read_clean_lines(spark, clean_path), spark.read.parquet(quarantine_path)


CLEAN_SCHEMA = (
    "sales_order_number string, line_number int, measure_group string, order_date date, "
    "ship_date date, order_year int, order_semester int, product_key bigint, employee_key bigint, "
    "order_quantity int, sales_amount decimal(18,2), load_ts timestamp"
)


def read_clean_lines(spark, path: str) -> DataFrame:
    """Read a clean fact written by :func:`load_order_lines`, columns in order.

    The schema is given, not inferred, so partition columns keep their types
    and no file footer is read to plan the scan.  A merge leaves a row without an
    order number in a partition that lost its last line; it is no line.
    """
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS).where("sales_order_number is not null")

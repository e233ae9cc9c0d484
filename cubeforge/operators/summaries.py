"""Declared summary tables: building, auditing, refreshing and answering
coarser questions from them.

A design names a measure group and a grain (a list of level names).  All
designs are stored in one summary table, partitioned by ``measure_group``,
``aggregation_name`` and ``order_year``; a level that is not in a design's
grain is NULL in its rows.  A build log records, per design and fact
partition, when it was built and how many lines it read.

Plan shape.  Every design is computed in one pass over the fact: lines are
summed once at the finest grain, and these sums are added up over the levels of
each design.  Spark combines them map-side before the shuffle, so a hot partition
(one channel and year holding a third of the lines) costs one row per task and
cell.  Refreshing rewrites only the partitions that need it, with dynamic
partition overwrite.

Only measures whose partial results re-add exactly (sums, counts, minima,
maxima) may be stored; designs asking for anything else are rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cubeforge.functions.text import fold_key
from cubeforge.operators.cube import MONEY_SUM
from cubeforge.session import cut_lineage

# Level names a grain may use, and how each is derived from the cube fact.
LEVELS: Mapping[str, Callable[[], Column]] = {
    "calendar_year": lambda: F.col("order_year"),
    "calendar_semester": lambda: F.col("order_semester"),
    "month_number": lambda: F.month("order_date").cast("int"),
    "category": lambda: F.col("category"),
    "product_key": lambda: F.col("product_key"),
    "employee_key": lambda: F.col("employee_key"),
    "ship_year": lambda: F.col("ship_year"),
}

# Stored measures: (name, kind, input column).
MEASURES = [
    ("sales_amount", "sum", "sales_amount"),
    ("order_quantity", "sum", "order_quantity"),
    ("line_count", "count", None),
]
RESUMMABLE = {"sum", "count", "present", "min", "max"}
PARTITIONS = ["measure_group", "aggregation_name", "order_year"]


def _stored(measures) -> list[tuple[str, str, str | None]]:
    """The measures and, for each sum, how many lines have a value in it: when the last
    of them is taken back, the sum is NULL again and not zero."""
    return [*measures, *[(f"{name}_lines", "present", source) for name, kind, source in measures if kind == "sum"]]


def check_measures(measures: Sequence[tuple[str, str, str | None]]) -> None:
    """Reject measures whose stored partial results cannot be re-added."""
    bad = [name for name, kind, _ in measures if kind not in RESUMMABLE]
    if bad:
        raise ValueError(f"measures {bad} cannot be re-summed from a summary")


def declared_designs(designs: DataFrame) -> DataFrame:
    """The distinct designs ``(measure_group, aggregation_name, grain)``.  Unknown
    level names are rejected."""
    found = designs.select("measure_group", "aggregation_name", "grain").dropDuplicates(["measure_group", "aggregation_name"])
    known = F.array(*[F.lit(level) for level in LEVELS])
    bad = found.where(F.size(F.array_except("grain", known)) > 0).first()
    if bad:
        unknown = [level for level in bad["grain"] if level not in LEVELS]
        raise ValueError(f"design {bad['aggregation_name']}: unknown levels {unknown}")
    return found


def _measure_aggregates(measures) -> list[Column]:
    out = []
    for name, kind, source in measures:
        if kind in ("count", "present"):
            out.append(F.count(F.lit(1) if kind == "count" else source).cast("bigint").alias(name))
        else:
            agg = {"sum": F.sum, "min": F.min, "max": F.max}[kind](source)
            out.append(agg.cast(MONEY_SUM if name == "sales_amount" else "bigint").alias(name))
    return out


def _added_up(measures) -> list[Column]:
    """Measures from partial results of :func:`_measure_aggregates`."""
    out = []
    for name, kind, _ in measures:
        agg = {"min": F.min, "max": F.max}.get(kind, F.sum)(name)
        out.append(agg.cast(MONEY_SUM if name == "sales_amount" else "bigint").alias(name))
    return out


def summarize(fact: DataFrame, designs: DataFrame, measures=MEASURES) -> DataFrame:
    """Rows of every design over ``fact`` (the cube fact), in the stored
    layout: partition columns, every level, the measures, and for each sum the
    number of lines with a value.

    Facts are summed once at the finest grain.  These sums, not the lines, meet
    each design of their measure group and are added up over the levels it names.
    """
    check_measures(measures)
    measures, levels = _stored(measures), list(LEVELS)
    finest = fact.select(
        "measure_group", "order_year", *[LEVELS[n]().alias(n) for n in levels],
        *{source for _, _, source in measures if source},
    ).groupBy("measure_group", "order_year", *levels).agg(*_measure_aggregates(measures))
    # One row per design: dealt by measure group, all sums of a group would meet in one task.
    named = F.broadcast(designs.select("measure_group", "aggregation_name", "grain"))
    of_design = finest.join(named, "measure_group").select(
        *PARTITIONS, *[F.when(F.array_contains("grain", n), F.col(n)).alias(n) for n in levels],
        *[name for name, _, _ in measures],
    )
    return of_design.groupBy(*PARTITIONS, *levels).agg(*_added_up(measures))


def write_summaries(rows: DataFrame, store: str) -> None:
    """Write summary rows, replacing only the partitions they cover."""
    (
        rows.hint("rebalance", *PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(store)
    )


STORE_SCHEMA = (
    "measure_group string, aggregation_name string, order_year int, calendar_year int, "
    "calendar_semester int, month_number int, category string, product_key bigint, "
    "employee_key bigint, ship_year int, sales_amount decimal(28,2), order_quantity bigint, "
    "line_count bigint, sales_amount_lines bigint, order_quantity_lines bigint"
)


def read_summary(spark, store: str, measure_group: str, aggregation_name: str) -> DataFrame:
    """One design's rows; the filters prune the store to its partitions.  A
    refresh leaves a row of no lines in a partition that lost all of them."""
    return (
        spark.read.schema(STORE_SCHEMA).parquet(store)
        .where((F.col("measure_group") == measure_group) & (F.col("aggregation_name") == aggregation_name))
        .where("line_count > 0")
    )


def apply_changes(store: str, designs: DataFrame, removed: DataFrame, added: DataFrame, measures=MEASURES) -> DataFrame:
    """Bring the summaries at ``store`` up to date from the changes alone, without
    reading the rest of the fact.

    ``removed`` and ``added`` are cube facts: the lines as the summaries count them, and
    as they are now.  A revised line is in both, and so are the lines of a product that
    moved to another category.  Each side is summed per cell of every design, the
    removed one with its sign turned, and added to the stored cells.  Only partitions
    with a change are read and rewritten; one that loses all lines keeps a row of none.

    Minima and maxima cannot be taken back and are refused.  Returns ``(measure_group,
    aggregation_name, partition_year, line_count)`` of the rewritten partitions.
    """
    if fixed := [name for name, kind, _ in measures if kind in ("min", "max")]:
        raise ValueError(f"measures {fixed} cannot be kept current by changes")
    spark, declared = removed.sparkSession, declared_designs(designs)
    kept, levels = _stored(measures), list(LEVELS)
    names = [name for name, *_ in kept]
    taken_back = summarize(removed, declared, measures).select(*PARTITIONS, *levels, *[(-F.col(n)).alias(n) for n in names])
    changes = cut_lineage(taken_back.unionByName(summarize(added, declared, measures)))
    touched = cut_lineage(changes.select(*PARTITIONS).distinct())
    stored = spark.read.schema(STORE_SCHEMA).parquet(store).join(touched, PARTITIONS, "left_semi")
    cells = stored.unionByName(changes).groupBy(*PARTITIONS, *levels).agg(*_added_up(kept)).where("line_count > 0")
    sums = {n: F.when(F.col(f"{n}_lines") > 0, F.col(n)) for n, kind, _ in measures if kind == "sum"}
    cells = cut_lineage(cells.withColumns(sums))  # written over what it was read from
    emptied = touched.join(cells, PARTITIONS, "left_anti").withColumn("line_count", F.lit(0).cast("bigint"))
    write_summaries(cells.unionByName(emptied, allowMissingColumns=True), store)
    return cells.unionByName(emptied, allowMissingColumns=True).groupBy(
        "measure_group", "aggregation_name", F.col("order_year").alias("partition_year")
    ).agg(F.sum("line_count").alias("line_count"))


def partition_marks(rows: DataFrame) -> DataFrame:
    """``(measure_group, aggregation_name, partition_year, lines, mark)``: how many lines
    each summary partition covers, and a checksum of its totals per category.  ``rows``
    have the partition columns, ``category`` and the measures."""
    totals = rows.groupBy(*PARTITIONS, "category").agg(*_added_up(MEASURES)).where("line_count > 0")
    return totals.groupBy("measure_group", "aggregation_name", F.col("order_year").alias("partition_year")).agg(
        F.sum("line_count").alias("lines"), F.bit_xor(F.xxhash64("category", *[name for name, *_ in MEASURES])).alias("mark")
    )


def stored_marks(spark, store: str) -> DataFrame:
    """:func:`partition_marks` of what ``store`` holds; none if there is no store."""
    try:
        rows = spark.read.schema(STORE_SCHEMA).parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], STORE_SCHEMA)
    return partition_marks(rows)


def expected_marks(fact: DataFrame, designs: DataFrame) -> DataFrame:
    """:func:`partition_marks` of what a full build over ``fact`` would hold, from one
    sum per partition and category."""
    totals = fact.groupBy("measure_group", "order_year", "category").agg(*_measure_aggregates(MEASURES))
    shown = F.when(F.array_contains("grain", "category"), F.col("category")).alias("category")
    return partition_marks(
        totals.join(F.broadcast(designs), "measure_group").select(*PARTITIONS, shown, *[name for name, *_ in MEASURES])
    )


def reaggregate(summary: DataFrame, rows: Sequence[str], measures=MEASURES) -> DataFrame:
    """Answer a coarser grain from stored rows: sums of sums and of counts."""
    check_measures(measures)
    out = []
    for name, kind, _ in measures:
        agg = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}[kind](name)
        out.append(agg.cast(MONEY_SUM if name == "sales_amount" else "bigint").alias(name))
    return summary.groupBy(*rows).agg(*out)


# --- the build log and its audit -------------------------------------------------------

BUILD_LOG_SCHEMA = (
    "build_id bigint, measure_group string, partition_year int, aggregation_name string, "
    "build_status string, built_at timestamp, rows_read bigint"
)


def fact_partitions(lines: DataFrame) -> DataFrame:
    """``(measure_group, partition_year)`` of clean lines with their line
    count and latest ``load_ts``."""
    return lines.groupBy("measure_group", F.col("order_year").alias("partition_year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.max("load_ts").alias("last_load_ts"),
    )


def last_good_builds(builds: DataFrame) -> DataFrame:
    """Latest successful build per design and partition; failed builds and
    repeated log lines change nothing."""
    return (
        builds.where(fold_key("build_status") == "ok")
        .groupBy("measure_group", "partition_year", "aggregation_name")
        .agg(F.max("built_at").alias("last_built_at"))
    )


def audit_summaries(partitions: DataFrame, designs: DataFrame, builds: DataFrame) -> DataFrame:
    """Status of every design for every fact partition of its group:
    'missing' (never built), 'stale' (built before the last load) or
    'current'."""
    named = designs.select("measure_group", "aggregation_name").distinct()
    pairs = partitions.join(named, "measure_group")
    joined = pairs.join(last_good_builds(builds), ["measure_group", "partition_year", "aggregation_name"], "left")
    status = (
        F.when(F.col("last_built_at").isNull(), F.lit("missing"))
        .when(F.col("last_built_at") < F.col("last_load_ts"), F.lit("stale"))
        .otherwise(F.lit("current"))
    )
    return joined.select(
        "measure_group", "partition_year", "aggregation_name", "last_built_at", "last_load_ts",
        status.alias("status"), "line_count",
    )


def build_records(done: DataFrame, builds: DataFrame) -> DataFrame:
    """Log rows for the partitions just built: ids continue after the
    largest id in ``builds``; ``rows_read`` is the partition's line count.
    ``done`` holds one row per built (measure_group, partition_year,
    aggregation_name) with ``line_count``; it is bounded by partitions times
    designs."""
    base = builds.agg(F.coalesce(F.max("build_id"), F.lit(0))).scalar()
    order = Window.orderBy("measure_group", "partition_year", "aggregation_name")
    ordered = done.withColumn("_n", F.row_number().over(order))
    return ordered.select(
        (base + F.col("_n")).cast("bigint").alias("build_id"),
        "measure_group",
        F.col("partition_year").cast("int").alias("partition_year"),
        "aggregation_name",
        F.lit("ok").alias("build_status"),
        F.current_timestamp().alias("built_at"),
        F.col("line_count").cast("bigint").alias("rows_read"),
    )

"""Merging a later batch of raw order lines into a stored clean fact.

The stored fact is partitioned by ``measure_group`` and ``order_year``.  A
merge decides, per line key of the batch, what the table holds afterwards:

* the stored line, if it is later than everything the batch has for the key;
* the batch's latest version, if that is later and unique and valid;
* nothing, if the batch's latest version is later but ambiguous or invalid,
  or if it is as late as the stored line and differs from it.

The result equals a clean load over the stored history plus the batch, and
applying the same batch twice changes nothing.  A key rejected earlier has no
stored line to compare with; the quarantine table tells since when, and only a
later version brings the key back.

Only the partitions that hold a key of the batch, or receive one, are
rewritten.  The new content of those partitions is first written in full to a
staging folder (``work_dir``); only then is it copied over the table with
dynamic partition overwrite.  A merge stopped at any point is resumed by
calling it again with the same ``work_dir``: a finished staging copy is
reused, so no line is lost or counted twice.  A merge that has finished is marked
so, and calling it again changes nothing, whatever was merged since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from cubeforge.operators.clean import (
    CLEAN_COLUMNS,
    LINE_KEY,
    clean_from_resolved,
    quarantine_order_lines,
    read_clean_lines,
    resolve_line_versions,
)
from cubeforge.session import cut_lineage
from cubeforge.sources.tables import validate_schema

PARTITION_COLUMNS = ["measure_group", "order_year"]


def meet_batch(existing: DataFrame, batch_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The batch's keys resolved, and the stored lines of these keys.  Both are
    materialised: the merge asks for them several times, the stored fact is scanned
    for them once."""
    resolved = cut_lineage(resolve_line_versions(validate_schema(batch_raw, "order_lines")))
    return resolved, cut_lineage(existing.join(resolved.select(*LINE_KEY), LINE_KEY, "left_semi").select(*CLEAN_COLUMNS))


def merged_partitions(existing: DataFrame, resolved: DataFrame, met: DataFrame,
                      quarantine: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The new content of every touched partition, and the touched partitions, from
    the results of :func:`meet_batch`.

    Returns ``(content, touched)``: ``content`` holds the clean columns of
    every line the touched partitions keep or receive; ``touched`` lists the
    ``(measure_group, order_year)`` pairs that hold or receive a batch key.
    Batch lines no later than their key's last row in ``quarantine`` stay out.
    """
    batch_keys = resolved.select(*LINE_KEY, F.col("latest.load_ts").alias("_b_ts"))
    batch_lines = clean_from_resolved(resolved)
    if quarantine is not None:
        rejected = quarantine.groupBy(*LINE_KEY).agg(F.max("load_ts").alias("_r_ts"))
        batch_lines = batch_lines.join(rejected, LINE_KEY, "left").where(
            F.col("_r_ts").isNull() | (F.col("load_ts") > F.col("_r_ts"))
        ).drop("_r_ts")

    hit = met.join(batch_keys, LINE_KEY)
    candidate = batch_lines.join(
        hit.select(*LINE_KEY, F.struct(*CLEAN_COLUMNS).alias("_stored"), F.col("load_ts").alias("_s_ts")),
        LINE_KEY, "left",
    )
    batch_new = candidate.where(
        F.col("_s_ts").isNull()
        | (F.col("load_ts") > F.col("_s_ts"))
        | ((F.col("load_ts") == F.col("_s_ts")) & F.struct(*CLEAN_COLUMNS).eqNullSafe(F.col("_stored")))
    ).select(*CLEAN_COLUMNS)
    # A stored line survives only when the batch has nothing as late for it.
    stored_kept = hit.where(F.col("load_ts") > F.col("_b_ts")).select(*CLEAN_COLUMNS)
    winners = batch_new.unionByName(stored_kept)

    touched = cut_lineage(hit.select(*PARTITION_COLUMNS).unionByName(winners.select(*PARTITION_COLUMNS)).distinct())
    untouched_rows = (
        existing.join(F.broadcast(touched), PARTITION_COLUMNS, "left_semi")  # one row per partition; the fact stays put
        .join(batch_keys.select(*LINE_KEY), LINE_KEY, "left_anti")
        .select(*CLEAN_COLUMNS)
    )
    return untouched_rows.unionByName(winners), touched


def newly_rejected(batch_raw: DataFrame, resolved: DataFrame, met: DataFrame) -> DataFrame:
    """Quarantine rows of the batch: those its own load rejects, and lines as
    late as a stored line that differs from them.  Rows older than the stored line
    decide nothing and are left out."""
    own = quarantine_order_lines(batch_raw, resolved)
    stored = met.select(*LINE_KEY, F.col("load_ts").alias("_s_ts"), F.struct(*CLEAN_COLUMNS).alias("_stored"))
    lines = clean_from_resolved(resolved).select(*LINE_KEY, F.struct(*CLEAN_COLUMNS).alias("_line"))
    ties = (
        resolved.join(lines, LINE_KEY).join(stored, LINE_KEY)
        .where((F.col("latest.load_ts") == F.col("_s_ts")) & ~F.col("_line").eqNullSafe(F.col("_stored")))
        .select(*LINE_KEY, "latest.load_ts", "latest.channel", "latest.order_date",
                F.lit("ambiguous_version").alias("reason"), F.lit(1).cast("bigint").alias("copies"))
    )
    later = own.join(stored.drop("_stored"), LINE_KEY, "left").where(
        F.col("_s_ts").isNull() | (F.col("load_ts") >= F.col("_s_ts"))
    )
    return later.select(*own.columns).unionByName(ties)


def merge_batch(table_path: str, batch_raw: DataFrame, work_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Merge ``batch_raw`` into the clean fact stored at ``table_path``.

    ``work_dir`` is a folder this merge owns, stable for one batch; the
    staged partitions, the touched partitions and a completion mark live
    there.  Returns the table as read back after the merge.  A partition that
    loses all its lines is overwritten with one row without an order number, which
    readers of the table leave out: dynamic overwrite cannot empty a partition.

    ``quarantine_path`` is the quarantine table of the load; the merge respects it
    and adds the rows it rejects.  Without it, an old version that arrives after its
    key was rejected is taken for a new line.
    """
    spark = batch_raw.sparkSession
    staged = f"{work_dir}/content"
    touched_path = f"{work_dir}/touched"
    mark, done = f"{work_dir}/staged", f"{work_dir}/merged"
    if _marked(spark, done):
        return read_clean_lines(spark, table_path)
    if not _marked(spark, mark):
        existing = read_clean_lines(spark, table_path)
        quarantine = spark.read.parquet(quarantine_path) if quarantine_path else None
        resolved, met = meet_batch(existing, batch_raw)
        content, touched = merged_partitions(existing, resolved, met, quarantine)
        if quarantine_path:
            newly_rejected(batch_raw, resolved, met).write.mode("overwrite").parquet(f"{work_dir}/rejected")
        touched.write.mode("overwrite").parquet(touched_path)
        (
            content.hint("rebalance", *PARTITION_COLUMNS)
            .write.mode("overwrite")
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(staged)
        )
        spark.range(1).write.mode("overwrite").parquet(mark)
    content = read_clean_lines(spark, staged)
    emptied = spark.read.parquet(touched_path).join(
        content.select(*PARTITION_COLUMNS).distinct(), PARTITION_COLUMNS, "left_anti"
    )
    empty = emptied.select(*[
        F.col(c) if c in PARTITION_COLUMNS else F.lit(None).cast(content.schema[c].dataType).alias(c) for c in content.columns
    ])
    (
        content.unionByName(empty).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(table_path)
    )
    if quarantine_path:
        # a merge stopped after this step does not list its rows again
        listed = spark.read.parquet(quarantine_path).select(*LINE_KEY, "load_ts")
        spark.read.parquet(f"{work_dir}/rejected").join(listed, [*LINE_KEY, "load_ts"], "left_anti").write.mode(
            "append"
        ).parquet(quarantine_path)
    spark.range(1).write.mode("overwrite").parquet(done)
    return read_clean_lines(spark, table_path)


def _marked(spark, mark: str) -> bool:
    """Whether an earlier call finished a step: its mark, written last, reads
    back as one row."""
    try:
        return spark.read.parquet(mark).count() == 1
    except AnalysisException:
        return False

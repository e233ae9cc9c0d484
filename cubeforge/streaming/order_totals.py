"""Daily sales per channel group, kept up to date from a stream of raw order
lines that arrive late, repeated and revised.

Each micro-batch is reduced to one version per line key, as the clean load does
it (:func:`line_versions`), and two folders are written under its batch id:

* ``lines``: these versions, with what each adds to the totals (NULL for an
  invalid line);
* ``changes``: per channel group and day, what the batch added to and took from
  the totals: its keys as they now stand less as they stood before.

A repeat changes nothing, and a revision moves a line to its new day.  Current
totals are the sum of all changes.  The ``lines`` of earlier batches are all the
state there is: a line is written once, when it arrives, and nothing is held in
memory between batches.  A micro-batch that runs again after a stop reads only
batches before it and overwrites its own folders, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubeforge.functions.measures import channel_to_measure_group
from cubeforge.operators.clean import LINE_KEY, is_valid_line, line_versions
from cubeforge.operators.cube import MONEY_SUM
from cubeforge.sources.tables import SCHEMAS

RAW_SCHEMA = T.StructType([T.StructField(c, t) for c, t in SCHEMAS["order_lines"]])
_FINGERPRINT = "fp: struct<h1: bigint, h2: int>"
LINE_SCHEMA = (
    f"line struct<sales_order_number: string, line_number: int>, latest struct<load_ts: timestamp, {_FINGERPRINT}, "
    "counted: struct<measure_group: string, order_date: date, sales_amount: decimal(18,2), order_quantity: int>>, "
    f"lowest struct<neg_ts: bigint, {_FINGERPRINT}>, batch_id bigint"
)
CHANGE_SCHEMA = (
    "measure_group string, order_date date, sales_amount decimal(28,2), amounts bigint, "
    "order_quantity bigint, line_count bigint, batch_id bigint"
)
_COUNTED = ["measure_group", "order_date", "sales_amount", "order_quantity"]


def batch_lines(raw: DataFrame) -> DataFrame:
    """The version that ``raw`` has of each line key, with what it adds to the totals."""
    latest = F.col("latest")
    values = [
        channel_to_measure_group(latest["channel"]), latest["order_date"], latest["sales_amount"], latest["order_quantity"],
    ]
    counted = F.when(
        is_valid_line(latest["order_date"], latest["channel"]), F.struct(*[v.alias(n) for v, n in zip(values, _COUNTED)])
    )
    return line_versions(raw).select(
        F.struct(*LINE_KEY).alias("line"),
        F.struct(latest["load_ts"].alias("load_ts"), latest["fp"].alias("fp"), counted.alias("counted")).alias("latest"),
        "lowest",
    )


def _counted(latest: Column, lowest: Column) -> Column:
    """What a line adds to the totals; NULL if it is invalid or its latest version ambiguous."""
    return F.when(latest["fp"] == lowest["fp"], latest["counted"])


def _changes(lines: DataFrame, batch_id: int) -> DataFrame:
    """What batch ``batch_id`` changes in the totals, per channel group and day."""
    new = lines.where(F.col("batch_id") == batch_id).select("line", "latest", "lowest")
    earlier = lines.where(F.col("batch_id") < batch_id).select(
        "line", F.col("latest").alias("_latest"), F.col("lowest").alias("_lowest")
    )
    # Equal structs may hold NULLs, so a key with a NULL meets itself.  The join leaves
    # the rows of a key together, and the aggregation needs no shuffle of its own.
    met = new.join(earlier, "line", "left").groupBy("line").agg(
        *[F.max(c).alias(c) for c in ("latest", "_latest")], *[F.min(c).alias(c) for c in ("lowest", "_lowest")]
    )
    now = _counted(F.greatest("latest", "_latest"), F.least("lowest", "_lowest"))
    before = _counted(F.col("_latest"), F.col("_lowest"))
    sides = F.array(F.struct(now.alias("counted"), F.lit(1).alias("sign")), F.struct(before.alias("counted"), F.lit(-1).alias("sign")))
    signed = met.where(~now.eqNullSafe(before)).select(F.inline(sides)).select("counted.*", "sign")
    summed = signed.where("measure_group is not null").groupBy("measure_group", "order_date").agg(
        F.sum(F.col("sales_amount") * F.col("sign")).cast(MONEY_SUM).alias("sales_amount"),
        F.sum(F.when(F.col("sales_amount").isNotNull(), F.col("sign")).otherwise(0)).alias("amounts"),
        F.sum(F.col("order_quantity").cast("bigint") * F.col("sign")).alias("order_quantity"),
        F.sum("sign").alias("line_count"),
    )
    numbers = ["sales_amount", "amounts", "order_quantity", "line_count"]
    return summed.where(F.greatest(*[F.abs(F.coalesce(F.col(c), F.lit(0))) for c in numbers]) > 0)


def _sink(output_dir: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_lines(batch).write.mode("overwrite").parquet(f"{output_dir}/lines/batch_id={batch_id}")
        lines = batch.sparkSession.read.schema(LINE_SCHEMA).parquet(f"{output_dir}/lines")
        _changes(lines, batch_id).write.mode("overwrite").parquet(f"{output_dir}/changes/batch_id={batch_id}")

    return write_batch


def run_daily_totals(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                     files_per_trigger: int | None = None) -> None:
    """Process every file that has landed in ``source_dir`` and stop.

    ``checkpoint_dir`` holds the stream's offsets; calling again
    with the same folders resumes where the last run stopped, and only files
    landed since are read.  ``files_per_trigger`` bounds a micro-batch; without
    it, one takes all that has landed.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    query = (
        reader.parquet(source_dir)
        .writeStream
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_sink(output_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def daily_changes(spark: SparkSession, output_dir: str) -> DataFrame:
    """The updates each batch made to a channel group's day."""
    return spark.read.schema(CHANGE_SCHEMA).parquet(f"{output_dir}/changes")


def daily_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current totals per channel group and day; days left without lines are
    dropped."""
    summed = daily_changes(spark, output_dir).groupBy("measure_group", "order_date").agg(
        *[F.sum(c).alias(c) for c in ("sales_amount", "amounts", "order_quantity", "line_count")]
    )
    return summed.where("line_count > 0").select(
        "measure_group", "order_date",
        F.when(F.col("amounts") > 0, F.col("sales_amount")).cast(MONEY_SUM).alias("sales_amount"),
        "order_quantity", "line_count",
    )

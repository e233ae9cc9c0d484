"""Mixing sources to target weights, with a limit on repetition.

A source of weight ``w`` should get ``w`` parts of the mix, but no more than
``max_epochs`` times its own size.  Sources over that limit are clamped to it,
and what they leave goes to the others by weight, until none is over its limit.
Each round is one sum over the table of sources.

A source's documents are then repeated as often as the target allows in whole;
for the fraction that remains, documents are taken in the order of a seeded hash
until their words make it up.  The place where to stop comes from a histogram of
the hash, so no source is gathered in one task, and reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubeforge.llm.joins import broadcast_few
from cubeforge.llm.words import WORD
from cubeforge.operators.positions import with_position
from cubeforge.session import cut_lineage

_SLICE_BITS = 12  # slices of the hash range in which a source's words are counted


def count_words(text: Column) -> Column:
    """Words of a whole text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weights_in_turn(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give the sources, ordered by code point with null last, the ``weights``
    in turn."""
    numbered = with_position(sources, [F.col("source").asc_nulls_last()])
    given = F.array(*[F.lit(float(w)) for w in weights])
    return numbered.withColumn("weight", F.get(given, ((F.col("pos") - 1) % len(weights)).cast("int"))).drop("pos")


def fill_to_weights(sources: DataFrame, total: float, max_epochs: float = 2.0) -> DataFrame:
    """Add ``target`` to ``sources(weight, source_size)``: shares of ``total`` by
    weight, none above ``max_epochs * source_size``.  If the limits together
    are below ``total``, every source is at its limit."""
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level = None
    while True:
        over = F.lit(False) if level is None else F.col("weight") * F.lit(level) > limit
        clamped, open_weight = sources.agg(
            F.coalesce(F.sum(F.when(over, limit)), F.lit(0.0)), F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0))
        ).first()
        if not open_weight:
            return sources.withColumn("target", limit)
        raised = (total - clamped) / open_weight
        if level is not None and raised <= level:
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit))
        level = raised


def _draw(id_column: str, text_column: str, seed: int) -> Column:
    """A row's place in the order in which its source's rows are taken."""
    return F.xxhash64(F.lit(seed), F.col(id_column).cast("long"), F.col(text_column))


def _source_places(sized: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """For each source of ``sized(source, size, draw)``: ``of_source, source_size,
    target``, how often the mix takes it as a ``whole``, and where the remaining
    fraction ends: rows of a lower draw than ``last`` are taken once more, and so
    are ``quota`` of the ``ties`` rows with just that draw."""
    part = F.shiftright("draw", 64 - _SLICE_BITS)
    slices = cut_lineage(sized.groupBy("source", part.alias("slice")).agg(F.sum("size").alias("words")))
    totals = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    total = totals.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    sources = fill_to_weights(weights_in_turn(totals, weights), share * total, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = cut_lineage(
        sources.withColumn("whole", F.floor(epochs).cast("int"))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
        .select(F.col("source").alias("of_source"), "source_size", "target", "whole", "rest")
    )
    same_source = F.col("source").eqNullSafe(F.col("of_source"))
    # the slice of draws in which a source's rows reach the remaining fraction
    upward = Window.partitionBy("source").orderBy("slice")
    stops = broadcast_few(
        slices.withColumn("after", F.sum("words").over(upward)).withColumn("before", F.col("after") - F.col("words"))
        .join(sources, same_source).filter((F.col("rest") > 0) & (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("after")))
        .select("of_source", F.col("slice").alias("stop"), (F.col("rest") - F.col("before")).alias("wanted"))
    )
    # in that slice, a row is taken if its middle word still is
    inside = Window.partitionBy("of_source").orderBy("draw")
    row_size = F.col("words") / F.col("ties")
    quota = F.when(F.col("words") > 0, F.floor((F.col("wanted") - F.col("upto") + F.col("words")) / row_size + 0.5)).when(
        F.col("upto") <= F.col("wanted"), F.col("ties")
    ).otherwise(0)
    ends = (
        sized.withColumn("slice", part).join(stops, same_source & (F.col("slice") == F.col("stop")))
        .groupBy("of_source", "stop", "wanted", "draw").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("ties"))
        .withColumn("upto", F.sum("words").over(inside))
        .withColumn("quota", F.greatest(F.lit(0), F.least(quota, F.col("ties"))).cast("long"))
        .groupBy(F.col("of_source").alias("end_source"))
        .agg(F.max_by(F.struct("draw", "quota", "ties"), F.when(F.col("quota") > 0, F.col("draw"))).alias("end"),
             F.min("stop").alias("stop"))
    )
    slice_start = F.shiftleft("stop", 64 - _SLICE_BITS)
    return broadcast_few(
        sources.join(ends, F.col("of_source").eqNullSafe(F.col("end_source")), "left").select(
            "of_source", "source_size", "target", "whole", F.coalesce("end.draw", slice_start).alias("last"),
            F.coalesce("end.quota", F.lit(0)).alias("quota"), F.coalesce("end.ties", F.lit(0)).alias("ties"),
        )
    )


def _with_copies(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``source_size, target, copies`` to ``rows(source, draw, ...)``."""
    placed = rows.join(places, F.col("source").eqNullSafe(F.col("of_source")))
    at_end = (F.col("draw") == F.col("last")) & (F.col("quota") > 0)
    once_more = F.coalesce((F.col("draw") < F.col("last")) | (at_end & (F.col("quota") == F.col("ties"))), F.lit(False))
    split = at_end & (F.col("quota") < F.col("ties"))
    made = [*rows.columns, "source_size", "target"]
    whole = placed.select(*made, (F.col("whole") + once_more.cast("int")).alias("copies"), "quota", F.coalesce(split, F.lit(False)).alias("split"))
    if places.filter("quota > 0 and quota < ties").isEmpty():
        return whole.select(*made, "copies")
    # equal rows of which only some are taken once more
    numbered = with_position(whole.filter("split"), [F.col("source").asc_nulls_last()])
    firsts = numbered.groupBy(F.col("source").alias("of_source")).agg(F.min("pos").alias("first"))
    extra = (F.col("pos") - F.col("first") < F.col("quota")).cast("int")
    return whole.filter("not split").select(*made, "copies").unionByName(
        numbered.join(broadcast_few(firsts), F.col("source").eqNullSafe(F.col("of_source")))
        .select(*made, (F.col("copies") + extra).alias("copies"))
    )


def mix_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
               weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0,
               seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size,
    target, copies``.

    Sizes count words; the mix asks for ``share`` times all words.  A null
    source is a source of its own.  A source may end half a document off its
    target.  Rows that repeat an id or a text, or have no id, are documents of their
    own.
    """
    sized = cut_lineage(docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(source_column).alias("source"),
        count_words(F.col(text_column)).alias("size"), _draw(id_column, text_column, seed).alias("draw"),
    ))
    return _with_copies(sized, _source_places(sized, weights, share, max_epochs)).select(
        "doc_id", "size", "source_size", "target", "copies"
    )


def mix_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                  weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0,
                  seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as :func:`mix_copies`
    takes it, with all their columns."""
    draw = _draw(id_column, text_column, seed).alias("draw")
    source = F.col(source_column).alias("source")
    sized = cut_lineage(docs.select(source, count_words(F.col(text_column)).alias("size"), draw))
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), source, draw)
    taken = _with_copies(rows, _source_places(sized, weights, share, max_epochs))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents mixed by source: weights 5, 2, 1 in turn, one and a half times
    all words, no source more than twice."""
    mixed = mix_copies(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )

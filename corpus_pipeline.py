"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, folder)`` and
works on all rows that the one before kept; ``run`` writes every result as
Parquet in the shared checkpoint folder and reads it again for the next stage, so
a failed run has its finished stages on disk and a lost executor repeats no more
than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeforge.llm.classifier import keep_good_documents, train_quality_model
from cubeforge.llm.joins import broadcast_few
from cubeforge.llm.lines import remove_widespread_lines
from cubeforge.llm.mixing import mix_documents
from cubeforge.llm.ngram_join import near_duplicate_components
from cubeforge.llm.packing import pack_documents
from cubeforge.session import new_output_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the folder's labels, accepts."""
    model = train_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return keep_good_documents(docs, model)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    cleaned = remove_widespread_lines(docs)
    changed = F.col("n_removed_lines") > 0
    if "n_chars" in docs.columns:
        length = F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that of smallest id.  Rows that
    repeat an id are one document, that of the smallest text; rows without an id all
    stay."""
    repeated = broadcast_few(docs.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id"))
    whole_rows = F.struct("text", *[F.col(f"`{name}`") for name in docs.columns if name != "text"])
    once = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(whole_rows).alias("row")).select("row.*")
    documents = docs.join(repeated, "doc_id", "left_anti").unionByName(once)
    others = near_duplicate_components(docs).filter("component_id <> doc_id").select("doc_id")
    return documents.join(broadcast_few(others), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their weights."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in training sequences of 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = new_output_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs

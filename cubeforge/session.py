"""Where jobs keep their intermediate and output tables.

Jobs that write (loads, summaries, edited tables) or that cut lineage
(iterative hierarchy walks, positional indexes) need a folder every executor
can reach.  The cluster names it in ``spark.checkpoint.dir``; we read it from
the session and never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Raises if the session has none: a folder local to the driver would not be
    visible to executors on a cluster.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return directory.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, inside the shared folder."""
    return f"{shared_dir(spark)}/cubeforge/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the copy.

    Used by iterative jobs so that a lost executor recomputes one step, not the
    whole chain of joins that led to it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)

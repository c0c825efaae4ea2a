"""Session helpers: where jobs keep the tables they write.

Jobs that store stages need a folder every executor can reach.  That folder
is the cluster's ``spark.checkpoint.dir``; it is read from the session and
only set here when it is unset and Spark runs in local mode (tests, a laptop).
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidytables.sources.storage import _remove_own

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    In local mode a fresh folder is created and registered when none is set.
    On a cluster an unset folder is an error: a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; jobs need a shared folder for stored stages"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidytables-checkpoint-"))
    return sc.getCheckpointDir()


def job_root(spark: SparkSession, job: str) -> str:
    """A new, unique storage root for one run of a job, under the checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tidytables/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint folder and read it back.

    Cuts the lineage: later jobs read the files, which all executors share,
    and a lost executor costs no recomputation.
    """
    path = job_root(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_for_now(df: DataFrame, job: str) -> tuple[DataFrame, Callable[[], None]]:
    """As ``stored``, with a function that removes the new folder once nothing reads it any more."""
    spark = df.sparkSession
    path = job_root(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), lambda: _remove_own(spark, path)


def landed(spark: SparkSession, source_dir: str, name: str):
    """Read one landed Parquet table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))

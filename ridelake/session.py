"""Session-level helpers: where jobs may write their own tables and staging."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

_WORK_SUBDIR = "ridelake-work"


def shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster shares for checkpoints, named by ``spark.checkpoint.dir``.

    Staged tables go there too.  Without the setting there is no folder that
    all executors are sure to see, so that is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job, under the shared folder."""
    return f"{shared_dir(spark)}/{_WORK_SUBDIR}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")

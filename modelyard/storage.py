"""Shared storage for checkpoints and default job output paths."""

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory used by ``DataFrame.checkpoint()``, configuring it if necessary.

    Clusters must set ``spark.checkpoint.dir``. Only local sessions fall back to a temporary
    directory, because on a cluster it would be lost along with its node.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="modelyard-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_run_path(spark: SparkSession, job_name: str) -> str:
    """Return a unique path on shared storage for a job run."""
    return f"{ensure_checkpoint_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


def is_table_committed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` holds a committed Parquet table that a run can resume from."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        # UNABLE_TO_INFER_SCHEMA means the directory exists but its first write was interrupted.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True

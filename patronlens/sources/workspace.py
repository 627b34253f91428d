"""Checkpoint and scratch directories on shared storage, so that results survive executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_SETUP_LOCK = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where none is set, a single-machine session gets a temporary folder and a cluster is refused.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        current_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="patronlens-")
        if not current_dir:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_checkpoint_dir(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, preserving its partitioning and ordering."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()

"""Reliable checkpoints and temporary paths on storage shared by all executors."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Maximum number of rows that `broadcast_if_small` will broadcast.
BROADCAST_ROWS = 200_000


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session, whose executors all see one disk, may leave that setting out.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="quartermark-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint and count a narrow join input, adding a broadcast hint only if it is small."""
    rows = checkpoint(rows)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows

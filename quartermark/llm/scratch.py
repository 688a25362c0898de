"""Materialize intermediate tables in shared storage so they survive executor loss.

Operators also materialize an aggregate before joining it back to rows with a hot key. Adaptive
query execution splits a skewed partition only if both join sides come directly from a shuffle.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quartermark.operators.lineage import new_temp_path

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A temporary directory for one operator call's intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_temp_path(spark, label)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``. The result is readable until the ``with`` block exits."""
        return _write(df, f"{self._folder}/{uuid.uuid4().hex}")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        sc = self._spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in shared storage, keeping the files so returned results stay readable."""
    return _write(df, new_temp_path(df.sparkSession, label))


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, regardless of size, for a stored table that grows with the corpus.

    Spark would decide to broadcast based on compressed size, a poor estimate for arrays of spans.
    """
    return df.hint("merge")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each write in the block as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _write(df: DataFrame, path: str) -> DataFrame:
    with releasing_shuffles(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)

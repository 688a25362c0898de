"""Partition sizing based on row counts.

Spark sizes partitions by compressed bytes. Market data compresses so well, and fans out so much
after a shuffle, that a single task can end up with many millions of rows.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import batched
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark config key for the target number of rows per task.
TASK_ROWS_SETTING = "spark.quartermark.taskRows"
DEFAULT_TASK_ROWS = 400_000

# Number of consecutive days batched into a task, which writes one file per day.
SPAN_DAYS = 20

_SPAN_SCHEMA = pa.schema(
    dict.fromkeys(["_day", "_first", "_last"], pa.date32())
    | dict.fromkeys(["_offset", "_buckets"], pa.int32())
)


def task_count(spark: SparkSession, num_rows: int) -> int:
    """Return the number of tasks needed to process ``num_rows`` rows."""
    return max(
        ceil(num_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))),
        1,
    )


def spread(df: DataFrame, keys: Sequence[str], expected_rows: int) -> DataFrame:
    """Hash partition by ``keys`` into enough partitions for ``expected_rows``."""
    num_partitions = task_count(df.sparkSession, expected_rows)
    if num_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(num_partitions, *keys)


def repartition_by_key_range(
    df: DataFrame, keys: Sequence[str], expected_rows: int
) -> DataFrame:
    """Range partition by ``keys``, sizing the partitions as in ``spread``."""
    num_partitions = task_count(df.sparkSession, expected_rows)
    if num_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartitionByRange(*keys)
    return df.repartitionByRange(num_partitions, *keys)


class SlicePlan:
    """Batches consecutive days into spans and hash buckets each span by key based on its row count.

    Each bucket is one of ``count`` slices, numbered from 0. The lookup table has one row per day.
    """

    def __init__(self, spark: SparkSession, rows_per_day: Mapping[date, int]):
        self.count, plan_rows = 0, []
        for span in batched(sorted(rows_per_day), SPAN_DAYS):
            num_buckets = task_count(spark, sum(rows_per_day[day] for day in span))
            plan_rows += [
                (day, span[0], span[-1], self.count, num_buckets) for day in span
            ]
            self.count += num_buckets
        records = [dict(zip(_SPAN_SCHEMA.names, row)) for row in plan_rows]
        self._days = spark.createDataFrame(pa.Table.from_pylist(records, _SPAN_SCHEMA))

    def of_points(self, df: DataFrame, key: str, date_col: str) -> DataFrame:
        """Add each row's ``slice`` ID. Every date in ``date_col`` must be in the plan."""
        joined_df = df.join(F.broadcast(self._days), F.col(date_col) == F.col("_day"))
        return _with_slice_id(joined_df, key)

    def of_intervals(self, df: DataFrame, key: str, start: str, end: str) -> DataFrame:
        """Replicate each row for every ``slice`` its interval overlaps; a null end is unbounded."""
        spans_df = self._days.where("_day = _first")
        overlaps = F.expr(f"{start} <= _last AND ({end} IS NULL OR {end} >= _first)")
        return _with_slice_id(df.join(F.broadcast(spans_df), overlaps), key)


def _with_slice_id(df: DataFrame, key: str) -> DataFrame:
    slice_id = F.col("_offset") + F.pmod(F.hash(key), F.col("_buckets"))
    return df.withColumn("slice", slice_id).drop(*_SPAN_SCHEMA.names)

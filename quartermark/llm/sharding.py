"""Shard rows along a Hilbert curve over several metadata columns, for file pruning on any of them.

Each column is quantized into cells with roughly equal row counts. Rows are sorted by the Hilbert
index of their cell and split into contiguous ranges. The curve preserves locality, so each range
covers a compact region, and min/max statistics let most filters skip a file.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermark.llm.rows import nest_columns, unnest_columns
from quartermark.llm.scratch import Scratch, store
from quartermark.operators.windows import PRECEDING_FRAME

DIMENSIONS = ("lang", "source", "n_chars")

# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def assign_shards(
    documents: DataFrame,
    shards: int,
    dimensions: Sequence[str] = DIMENSIONS,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the gapless zero-based position in the shard.

    Shard row counts differ by at most one, so a dense cell may be split across shards.
    ``dimensions`` may be of any orderable type and get ``2 ** bits`` cells each; nulls go in the
    first cell. Ties on the curve are broken by ``doc_id``, nulls first, and then by a row hash. All
    rows are preserved, including duplicates. Input columns pass through unchanged, except that any
    with one of the three new names are replaced.
    """
    if shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "there must be a shard, and from 1 to 63 bits over all dimensions"
        )

    @F.arrow_udf("long")
    def hilbert_index_udf(cells: pa.Array) -> pa.Array:
        points = cells.flatten().to_numpy().reshape(len(cells), len(dimensions))
        return pa.array(hilbert_index(points, bits))

    with Scratch(documents.sparkSession, "quantiles") as scratch:
        cells = F.array(*(_cell(documents, name, bits, scratch) for name in dimensions))
    nested = nest_columns(
        documents, curve_index=hilbert_index_udf(cells), doc_id=F.col("doc_id")
    ).withColumns(
        {"draw": F.xxhash64(F.to_json("row")), "origin": F.spark_partition_id()}
    )
    local_position = F.monotonically_increasing_id() % (1 << _ROW_BITS)
    ordered = _range_partition(nested, "curve_index", "doc_id", "draw", "origin")
    ordered = store(
        ordered.select("row", "curve_index", "slice", local_position.alias("place")),
        "curve",
    )

    n_rows = max(ordered.count(), 1)
    global_position = F.col("before") + F.col("place")
    shard = _integer_divide(global_position * shards, n_rows)
    return unnest_columns(
        _with_partition_offsets(ordered, F.lit(1)),
        curve_index=F.col("curve_index"),
        shard=shard.cast("int"),
        slot=global_position - _integer_divide(shard * n_rows + shards - 1, shards),
    )


def write_shards(
    documents: DataFrame,
    path: str,
    shards: int,
    dimensions: Sequence[str] = DIMENSIONS,
    max_rows_per_file: int = 100_000,
) -> DataFrame:
    """Write ``assign_shards`` output to a new Parquet directory in curve order and return file stats.

    Each result row has a ``shard``, a ``file``, its row count in ``rows``, and the structs
    ``least`` and ``greatest`` with the file's minimum and maximum for every dimension.
    """
    assigned = assign_shards(documents, shards, dimensions)
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").option(
        "maxRecordsPerFile", max_rows_per_file
    ).parquet(path)
    written = documents.sparkSession.read.schema(assigned.schema).parquet(path)
    point = F.struct(*dimensions).alias("point")
    with_file_names = written.select("shard", F.input_file_name().alias("file"), point)
    min_max_stats = (
        F.struct(
            *(agg_fn(F.col("point")[name]).alias(name) for name in dimensions)
        ).alias(label)
        for label, agg_fn in (("least", F.min), ("greatest", F.max))
    )
    return with_file_names.groupBy("shard", "file").agg(
        F.count("*").alias("rows"), *min_max_stats
    )


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of coordinates using Skilling's method (2004)."""
    axes = np.array(points.T, np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1) == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are now the Gray code of the index.
    index = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _cell(documents: DataFrame, column: str, bits: int, scratch: Scratch) -> Column:
    """Quantize a column into cells by midrank. Collects one value per cell to the driver."""
    counts = documents.select(F.col(column).alias("value")).groupBy("value").count()
    values = scratch.store(
        _range_partition(counts.where(F.col("value").isNotNull()), "value")
    )
    (total,) = values.agg(F.sum("count")).first()
    if not total:
        return F.lit(0)
    cumulative_count = F.col("before") + F.sum("count").over(
        Window.partitionBy("slice").orderBy("value")
    )
    cell = F.floor((cumulative_count - F.col("count") / 2) / total * (1 << bits))
    quantized = _with_partition_offsets(values, F.col("count")).select(
        "value", cell.alias("cell")
    )
    cells, lower_bounds = zip(
        *sorted(quantized.groupBy("cell").agg(F.min("value")).collect()), strict=True
    )
    lower_bounds = F.array(
        *(F.lit(bound).cast(values.schema["value"].dataType) for bound in lower_bounds)
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(lower_bounds, index + step) <= F.col(column), index + step
        ).otherwise(index)

    steps = F.lit([1 << level for level in reversed(range(len(cells).bit_length()))])
    return F.get(F.lit(list(cells)), F.aggregate(steps, F.lit(0), binary_search_step))


def _range_partition(df: DataFrame, *sort_keys: str) -> DataFrame:
    """Range-partition and sort ``df``, adding the partition id as ``slice``.

    Partition bounds are sampled, so materialize the result before reusing it.
    """
    ordered = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return ordered.withColumn("slice", F.spark_partition_id())


def _with_partition_offsets(df: DataFrame, weight: Column) -> DataFrame:
    """Add ``before``, the total weight of preceding partitions. Broadcasts one row per partition."""
    totals = df.groupBy("slice").agg(F.sum(weight).alias("weight"))
    preceding_weight = F.sum("weight").over(
        Window.orderBy("slice").rowsBetween(*PRECEDING_FRAME)
    )
    offsets = totals.select(
        "slice", F.coalesce(preceding_weight, F.lit(0)).alias("before")
    )
    return df.join(F.broadcast(offsets), "slice")


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))

"""Apply Python functions to the rows of each partition using Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sized

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = Iterator[tuple]

# Flush an output batch once it has this many rows, or this many characters, bytes and elements.
_BATCH_ROWS = 1024
_BATCH_ITEMS = 1 << 20


def map_rows(
    df: DataFrame, transform: Callable[[Rows], Rows], schema: str
) -> DataFrame:
    """Stream each partition through a generator that takes and yields tuples in column order."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_batches(transform(_to_tuples(batches)), arrow_schema)

    return df.mapInArrow(transform_partition, spark_schema)


def map_sorted_rows(
    df: DataFrame,
    partition_keys: list[str],
    sort_cols: list,
    transform: Callable[[Rows], Rows],
    schema: str,
) -> DataFrame:
    """Repartition by key, sort each partition by key and ``sort_cols``, then apply ``map_rows``."""
    return map_rows(
        df.repartition(*partition_keys).sortWithinPartitions(
            *partition_keys, *sort_cols
        ),
        transform,
        schema,
    )


def _to_tuples(batches: Iterable[pa.RecordBatch]) -> Rows:
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_ROWS):
            columns = batch.slice(start, _BATCH_ROWS).columns
            yield from zip(*(column.to_pylist() for column in columns), strict=True)


def _to_batches(rows: Rows, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, item_count = [], 0
    for row in rows:
        buffer.append(row)
        item_count += sum(len(value) for value in row if isinstance(value, Sized))
        if len(buffer) == _BATCH_ROWS or item_count >= _BATCH_ITEMS:
            yield _build_record_batch(buffer, schema)
            buffer, item_count = [], 0
    if buffer:
        yield _build_record_batch(buffer, schema)


def _build_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(zip(*rows, strict=True), schema.types, strict=True)
    return pa.record_batch(
        [pa.array(values, dtype) for values, dtype in columns], schema=schema
    )

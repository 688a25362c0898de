"""Table writes are atomic, and the load job accounts for every row."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quartermark.analytics.snapshots import fair_values
from quartermark.sources.files import Files
from quartermark.sources.schemas import TableSpec, SchemaError, columns
from quartermark.sources.tables import ConcurrentWriteError
from tests.compare import collect_sorted_rows
from tests.markets import make_dataframe

DDL = "day date, key string, value double"
UNPARTITIONED_SPEC = TableSpec("plain", columns(DDL), keys=("day", "key"))
DAY_PARTITIONED_SPEC = TableSpec(
    "by_day", columns(DDL), keys=("day", "key"), partition="day"
)
MONDAY = date(2020, 8, 3)
TUESDAY = date(2020, 8, 4)
ROWS = [(MONDAY, "a", 1.0), (TUESDAY, "a", 2.0), (TUESDAY, "b", 3.0)]


@pytest.mark.parametrize(
    "layout", [UNPARTITIONED_SPEC, DAY_PARTITIONED_SPEC], ids=lambda spec: spec.name
)
def test_failed_write_leaves_rows_and_properties_unchanged(spark, warehouse, layout):
    df = make_dataframe(spark, DDL, ROWS)
    warehouse.table(layout).overwrite(df, step=1)
    failing_df = (
        warehouse.table(layout)
        .read()
        .where(F.assert_true(F.col("key") == "a").isNull())
    )
    with pytest.raises(Exception, match="is not true"):
        warehouse.table(layout).overwrite(failing_df, step=2)
    assert collect_sorted_rows(warehouse.table(layout).read()) == ROWS
    assert warehouse.table(layout).properties == {"step": 1}


def test_merge_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table(DAY_PARTITIONED_SPEC)
    table.overwrite(make_dataframe(spark, DDL, ROWS))
    snapshot_df = table.read()
    folders_before = table.folders
    table.merge(make_dataframe(spark, DDL, [(TUESDAY, "b", None)]))
    assert collect_sorted_rows(warehouse.table(DAY_PARTITIONED_SPEC).read()) == [
        *ROWS[:2],
        (TUESDAY, "b", None),
    ]
    assert table.folders[str(MONDAY)] == folders_before[str(MONDAY)]
    assert collect_sorted_rows(snapshot_df) == ROWS


def test_replace_partitions_allows_empty_input_but_rejects_out_of_partition_rows(
    spark, warehouse
):
    table = warehouse.table(DAY_PARTITIONED_SPEC)
    table.overwrite(make_dataframe(spark, DDL, ROWS))
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_partitions([MONDAY], make_dataframe(spark, DDL, ROWS))
    table.replace_partitions([TUESDAY], DAY_PARTITIONED_SPEC.empty(spark))
    assert collect_sorted_rows(warehouse.table(DAY_PARTITIONED_SPEC).read()) == ROWS[:1]


def test_second_concurrent_writer_fails(spark, warehouse):
    first_writer = warehouse.table(UNPARTITIONED_SPEC)
    second_writer = warehouse.table(UNPARTITIONED_SPEC)
    first_writer.overwrite(make_dataframe(spark, DDL, ROWS))
    with pytest.raises(ConcurrentWriteError):
        second_writer.overwrite(make_dataframe(spark, DDL, ROWS[:1]))
    assert collect_sorted_rows(warehouse.table(UNPARTITIONED_SPEC).read()) == ROWS
    (orphaned_dir,) = warehouse.table(UNPARTITIONED_SPEC).unused_folders()
    assert collect_sorted_rows(spark.read.parquet(orphaned_dir)) == ROWS[:1]


def test_columns_are_resolved_by_name(spark, warehouse):
    df = make_dataframe(spark, DDL, ROWS)
    warehouse.table(UNPARTITIONED_SPEC).overwrite(df.select("value", "key", "day"))
    assert collect_sorted_rows(warehouse.table(UNPARTITIONED_SPEC).read()) == ROWS
    with pytest.raises(SchemaError, match="value should be double but is missing"):
        warehouse.table(UNPARTITIONED_SPEC).overwrite(df.drop("value"))


def test_append_preserves_existing_folders(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    table.append(make_dataframe(spark, DDL, ROWS[:1]))
    folders_before = table.folders
    table.append(make_dataframe(spark, DDL, ROWS[1:]))
    assert folders_before.items() < table.folders.items()
    assert collect_sorted_rows(warehouse.table(UNPARTITIONED_SPEC).read()) == ROWS


def test_exactly_one_concurrent_writer_creates_file(spark, tmp_path):
    files = Files(spark, str(tmp_path))
    contents = [str(i) for i in range(8)]
    with ThreadPoolExecutor(len(contents)) as pool:
        for name in map(str, range(20)):
            results = list(pool.map(files.create, [name] * len(contents), contents))
            assert [text for text, created in zip(contents, results) if created] == [
                files.read(name)
            ]
    assert len(files.names("")) == 20

"""Helpers for comparing query results with their reference SQL and with each other."""

import inspect
from collections.abc import Callable
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from quartermark.definitions import duckdb_sql
from quartermark.sources.schemas import FEEDS

# The date parameters that the reference SQL assumes.
REFERENCE_DATE_PARAMS = {"day": "20200828", "after": "20200331"}


def run_sql(source_dir: Path, sql: str) -> pa.Table:
    """Run DuckDB SQL with the raw feeds in ``source_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in FEEDS:
            path = source_dir / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(query: Callable, source_dir: Path) -> pa.Table:
    return run_sql(source_dir, duckdb_sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match within floating-point tolerance, ignoring row order."""
    tables = [
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    ]
    left, right = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert left == right, f"{left} != {right}"
    left, right = ([column.null_count for column in table.columns] for table in tables)
    assert left == right, f"null counts {left} != {right}"
    sort_fields = sorted(
        tables[0].schema, key=lambda field: pa.types.is_floating(field.type)
    )
    left, right = (
        table.sort_by([(field.name, "ascending") for field in sort_fields]).to_pandas(
            integer_object_nulls=True
        )
        for table in tables
    )
    pd.testing.assert_frame_equal(left, right, rtol=1e-9, atol=1e-11)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) of a small DataFrame as sorted tuples."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]

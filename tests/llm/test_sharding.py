"""Tests for Hilbert sharding: curve indexing, shard assignment and data skipping."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from quartermark.llm.queries import hilbert_shards
from quartermark.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    sort_rows,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)


def assert_balanced_contiguous_shards(sharded_df, num_shards):
    rows = collect_sorted_rows(sharded_df, "shard", "slot", "curve_index")
    sizes = Counter(shard for shard, *_ in rows)
    assert [row[:2] for row in rows] == [
        (s, i) for s in range(num_shards) for i in range(sizes[s])
    ]
    assert np.ptp([sizes[shard] for shard in range(num_shards)]) <= 1
    assert [row[2] for row in rows] == sorted(row[2] for row in rows)


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_filter_on_either_column_prunes_to_a_quarter_of_the_files(spark, tmp_path):
    grid = [
        (32 * x + y, f"site{x:02}", 2.0**y) for x, y in product(range(32), repeat=2)
    ]
    df = table(spark, "doc_id long, source string, weight double", grid)
    path = str(tmp_path / "shards")
    file_stats = write_shards(df, path, 16, ["source", "weight"]).collect()
    assert sum(stats.rows for stats in file_stats) == len(grid)
    for column, value in [("source", "site11"), ("weight", 2.0**29)]:
        matching_shards = {
            stats.shard
            for stats in file_stats
            if stats.least[column] <= value <= stats.greatest[column]
        }
        assert len(matching_shards) == 4
    assert collect_sorted_rows(spark.read.parquet(path), *df.columns) == grid


def test_skewed_cell_is_split_evenly_regardless_of_partitioning(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = documents(spark, ["same"] * 700 + ["x" * length for length in range(303)])
    baseline_df, repartitioned_df = (
        assign_shards(input_df, 8) for input_df in (df, df.repartition(5))
    )
    assert_balanced_contiguous_shards(baseline_df, 8)
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(repartitioned_df)


def test_handles_nulls_duplicates_and_fewer_rows_than_shards(spark):
    input_rows = [
        (None,) * 5,
        *[(1, "", None, "a", 0)] * 2,
        (2, generate_text(1, 50_000), None, "", 9),
    ]
    sharded_df = assign_shards(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, input_rows)), 8
    )
    assert_balanced_contiguous_shards(sharded_df, 8)
    assert sort_rows(row[:5] for row in sharded_df.collect()) == sort_rows(input_rows)
    assert set(collect_sorted_rows(sharded_df, "row", "slice", "place", "before")) == {
        ("extra",) * 4
    }


def test_empty_input_returns_no_rows_and_index_overflow_is_rejected(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards"), 8).isEmpty()
    with pytest.raises(ValueError, match="63 bits"):
        assign_shards(documents(spark, []), 8, bits=22)


def test_sharding_preserves_all_sample_documents(spark, sample):
    sharded_df = hilbert_shards(spark, sample)
    assert_balanced_contiguous_shards(sharded_df, 8)
    rows = read_sample_rows(sample, "documents")
    expected_sizes = (
        (row["doc_id"], len((row["text"] or "").encode()) + 1) for row in rows
    )
    assert collect_sorted_rows(sharded_df, "doc_id", "size") == sorted(expected_sizes)

"""Tests for cross-polytope LSH search against brute-force cosine similarity."""

import math
from dataclasses import replace

import numpy as np
import pytest

from quartermark.llm.cross_polytope import CrossPolytope, hadamard
from quartermark.llm.neighbours import SearchSettings, nearest_neighbours
from quartermark.llm.queries import nearest_embeddings
from tests.compare import collect_sorted_rows
from tests.llm.corpora import read_sample_rows, table, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def recall(results, ids, vectors, k):
    """Return recall@k, asserting that each query's ranks and scores are correct."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    hits = 0
    for query_id in {row[0] for row in results}:
        cosines = unit_vectors @ unit_vectors[index_by_id[query_id]]
        cosines[index_by_id[query_id]] = -2
        _, ranks, neighbours, scores = zip(
            *(row for row in results if row[0] == query_id), strict=True
        )
        assert ranks == tuple(range(1, k + 1)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert scores == pytest.approx(
            [cosines[index_by_id[vec_id]] for vec_id in neighbours], abs=1e-12
        )
        hits += sum(score >= np.sort(cosines)[-k] - 1e-12 for score in scores)
    return hits / len(results)


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]]) / math.sqrt(2)
    assert hadamard(np.eye(8)) == pytest.approx(np.kron(h2, np.kron(h2, h2)))


@pytest.mark.parametrize("hashes", [1, 2])
def test_probe_sequence_starts_at_hash_bucket_and_extends_without_duplicates(hashes):
    vectors = np.random.default_rng(0).normal(size=(50, 5))
    index = CrossPolytope(dimension=5, tables=3, hashes=hashes, probes=16)
    sequences = index.probe_sequences(vectors)
    assert (sequences[:, :, 0] == index.buckets(7 * vectors)).all()
    assert (
        sequences[:, :, :4] == replace(index, probes=4).probe_sequences(vectors)
    ).all()
    assert all(len(np.unique(vector_probes)) == 3 * 16 for vector_probes in sequences)


def test_index_parts_match_full_index_buckets_and_probes():
    vectors = np.random.default_rng(0).normal(size=(50, 5))
    index = CrossPolytope(dimension=5, tables=5, hashes=2, probes=3)
    parts = list(index.parts(2))
    assert [list(part.numbers) for part in parts] == [[0, 1], [2, 3], [4]]
    for method in (CrossPolytope.buckets, CrossPolytope.probe_sequences):
        concatenated = np.hstack([method(part, vectors) for part in parts])
        assert (concatenated == method(index, vectors)).all()


def test_clustered_search_uses_one_probe_and_is_independent_of_cell_and_batch_size(
    spark, caplog
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(np.repeat(rng.normal(size=(40, 24)), 25, axis=0), 0.1)
    df = table(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist())))
    unbatched_settings = SearchSettings(tables=4, tables_at_once=4)
    with caplog.at_level("INFO", "quartermark"):
        unbatched_rows, batched_rows = (
            collect_sorted_rows(
                nearest_neighbours(df, df.where("vec_id % 5 = 0"), 5, settings)
            )
            for settings in (
                unbatched_settings,
                replace(unbatched_settings, cell_rows=8, tables_at_once=3),
            )
        )
    assert unbatched_rows == batched_rows
    assert recall(unbatched_rows, range(1000), vectors, 5) >= 0.95
    assert "probes=1," in caplog.text


def test_similarity_ties_are_broken_by_smallest_id(spark):
    vectors = [(i, [1.0 + i % 2, 2.0 + 2 * (i % 2), 0.0]) for i in range(300)]
    df = table(spark, EMBEDDINGS_SCHEMA, vectors)
    result_df = nearest_neighbours(df, df.where("vec_id IN (1, 250)"), 3)
    expected = [(1, 1, 0), (1, 2, 2), (1, 3, 3), (250, 1, 0), (250, 2, 1), (250, 3, 2)]
    assert collect_sorted_rows(result_df, "query_id", "rank", "vec_id") == expected


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [3e300, 4e300])]
    valid_rows += [(2, [-1e-300]), (2, [-1.0, 5.0])]
    df = table(
        spark,
        EMBEDDINGS_SCHEMA,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)],
    )
    df = with_conflicting_columns(df)
    result_df = nearest_neighbours(
        df, df.where("vec_id IS NULL OR vec_id NOT IN (1, 2)"), 5
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, pytest.approx(0.6)),
        (0, 2, 2, -1.0),
    ]


def test_empty_input_returns_no_rows(spark):
    nonempty_df = table(spark, EMBEDDINGS_SCHEMA, [(1, [1.0])])
    empty_df = table(spark, EMBEDDINGS_SCHEMA, [])
    assert nearest_neighbours(empty_df, nonempty_df, 5).isEmpty()
    assert nearest_neighbours(empty_df, empty_df, 5).isEmpty()


def test_recall_on_queries_outside_tuning_sample(spark):
    vectors = np.random.default_rng(2).normal(size=(3000, 32))
    df = table(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist())))
    settings = SearchSettings(sample_queries=60)
    results = collect_sorted_rows(
        nearest_neighbours(df, df.where("vec_id % 5 = 0"), 5, settings)
    )
    assert len(results) == 600 * 5 and recall(results, range(3000), vectors, 5) >= 0.9


def test_recall_on_sample_embeddings(spark, sample):
    rows = read_sample_rows(sample, "embeddings")
    ids = [row["vec_id"] for row in rows]
    vectors = np.array([row["embedding"] for row in rows])
    results = collect_sorted_rows(nearest_embeddings(spark, sample))
    assert {row[0] for row in results} == {vec_id for vec_id in ids if vec_id % 50 == 0}
    assert recall(results, ids, vectors, 5) >= 0.9

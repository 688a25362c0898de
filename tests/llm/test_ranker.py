"""Tests for the Bradley-Terry ranker: fitting, selection threshold and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quartermark.llm.queries import quality_scores
from quartermark.llm.ranker import (
    extract_document_features,
    fit_logistic,
    fit_on_labels,
    fit_on_preferences,
    rank_documents,
)
from quartermark.llm.rows import bounded_sample
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
PREFERENCES_SCHEMA = "winner long, loser long"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_fit_recovers_true_weights_from_noisy_pairwise_comparisons():
    rng = np.random.default_rng(0)
    weights = np.array([1.5, -0.5, 0.0])
    differences = rng.normal(size=(40_000, 3))
    first_wins = rng.random(len(differences)) < 1 / (1 + np.exp(-differences @ weights))
    winner_minus_loser = np.where(first_wins[:, None], differences, -differences)
    assert fit_logistic(winner_minus_loser, 1.0, ridge=1e-6) == pytest.approx(
        weights, abs=0.05
    )


def test_preference_model_ranks_unseen_documents_and_excludes_bottom_quantile(spark):
    # Synthetic data: the amount of corruption increases with doc_id % 10.
    texts = [
        generate_text(i, 120).replace(" ", "## ", 11 * (i % 10)) for i in range(100)
    ]
    features_df = extract_document_features(documents(spark, texts))
    pairs = [(i, j) for i in range(80) for j in range(80) if i % 10 < j % 10]
    pairs += [(None, 1), (1, 999)]
    ranker = fit_on_preferences(
        features_df, table(spark, PREFERENCES_SCHEMA, pairs), max_examples=1000
    )
    ranked_df = rank_documents(features_df, ranker, drop_share=0.305)
    unseen_scores = [
        score for _, score in collect_sorted_rows(ranked_df, "doc_id", "score")[90:]
    ]
    assert unseen_scores == sorted(unseen_scores, reverse=True)
    assert collect_sorted_rows(ranked_df, "doc_id", "selected") == [
        (i, i % 10 < 7) for i in range(100)
    ]


def test_scores_edge_case_rows_and_ignores_invalid_labels(spark):
    texts = [
        generate_text(0, 50),
        generate_text(1, 50),
        generate_text(2, 50).upper(),
        generate_text(3, 80_000),
        *EDGE_CASE_TEXTS,
    ]
    df = documents(spark, [*texts, texts[0], texts[0]], [*range(len(texts)), 0, None])
    features_df = extract_document_features(with_conflicting_columns(df))
    valid_labels = [(0, 1), (1, 1), (2, 0)]
    ignored_labels = [(1, 1), (3, None), (4, 0), (4, 1), (None, 0), (777, 0)]
    ranker = fit_on_labels(
        features_df, table(spark, LABELS_SCHEMA, valid_labels + ignored_labels)
    )
    assert ranker == fit_on_labels(
        features_df, table(spark, LABELS_SCHEMA, valid_labels)
    )

    scored_rows = collect_sorted_rows(
        rank_documents(features_df, ranker), "doc_id", "score"
    )
    assert len(scored_rows) == df.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    scores = dict(scored_rows)
    assert scores[None] == scores[0] > scores[2]


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0)], 1 / 3)]
)
def test_all_documents_tie_and_are_selected_when_a_class_is_missing(
    spark, labels, score
):
    features_df = extract_document_features(documents(spark, ["one", "two words"]))
    ranked_df = rank_documents(
        features_df, fit_on_labels(features_df, table(spark, LABELS_SCHEMA, labels))
    )
    assert (
        collect_sorted_rows(ranked_df, "score", "selected")
        == [(pytest.approx(score, abs=1e-4), True)] * 2
    )


def test_empty_input_returns_no_rows(spark):
    features_df = extract_document_features(documents(spark, []))
    ranker = fit_on_preferences(features_df, table(spark, PREFERENCES_SCHEMA, []))
    assert rank_documents(features_df, ranker).isEmpty()


def test_bounded_sample_is_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        bounded_sample(spark.range(5000, numPartitions=n), 40, "id") for n in (1, 7)
    )
    assert (
        collect_sorted_rows(single_partition_df)
        == collect_sorted_rows(multi_partition_df)
        and single_partition_df.count() == 40
    )


def test_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    labels = read_sample_rows(sample, "labels")
    scores_df = quality_scores(spark, sample)
    rows_by_id = {row.doc_id: row for row in scores_df.collect()}
    assert all(
        row.held_out == is_held_out(doc_id) for doc_id, row in rows_by_id.items()
    )
    for quality in (0, 1):
        doc_ids = [label["doc_id"] for label in labels if label["quality"] == quality]
        assert (
            np.mean(
                [rows_by_id[i].predicted == quality for i in doc_ids if is_held_out(i)]
            )
            >= 0.9
        )

    flipped_labels = [
        label | {"quality": label["quality"] ^ is_held_out(label["doc_id"])}
        for label in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    documents_table = pq.read_table(
        sample / "documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(documents_table, tmp_path / "documents.parquet")
    assert_same_rows(quality_scores(spark, tmp_path), scores_df)

"""Tests for adaptive quality rules: document counts, quantile sketches and filtering."""

import re

import numpy as np
import pytest

from quartermark.llm.quality_rules import (
    COUNT_COLUMNS,
    QualityRules,
    filter_documents,
    compute_group_quartiles,
    evaluate_documents,
    compute_document_counts,
    merge_sketches,
    build_metric_sketches,
)
from quartermark.llm.queries import quality_verdicts
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    run_reference_query_on_documents,
    documents,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
)


def generate_text_with_hashtags(seed):
    return generate_text(seed, 80).replace(" ", " #")


def test_document_counts_match_hand_computed_values(spark):
    phrase = "a b c d e"
    filler = " ".join(f"w{i:02}" for i in range(40))
    cases = {
        None: (0, 0, 0, 0, 0, True),
        " \t\n\x0b\x0c\r\n \n ": (0, 0, 0, 0, 0, True),
        "😀\u00a0é <#>\n \nx\n \nx\nx \nx": (6, 10, 3, 2, 0, True),
        "a a a a a a": (6, 6, 0, 0, 6, True),
        f"{phrase} A b c d e": (10, 10, 0, 0, 0, False),
        f"{phrase} f x {phrase} f": (13, 13, 0, 0, 12, True),
        f"{phrase} {filler} {phrase}": (50, 130, 0, 0, 10, False),
        f"{phrase} {filler[4:]} {phrase}": (49, 127, 0, 0, 10, True),
        "no " * 200_000: (200_000, 400_000, 0, 0, 200_000, True),
    }
    evaluated_df = evaluate_documents(documents(spark, list(cases)))
    actual = collect_sorted_rows(evaluated_df, "doc_id", *COUNT_COLUMNS, "base_failed")
    assert [row[1:] for row in actual] == list(cases.values())


def test_sketches_merge_exactly_and_estimate_quartiles_within_one_percent(spark):
    texts = [
        " ".join(word * (1 + i % 9) for word in generate_text(i, 30).split())
        for i in range(201)
    ]
    full_sketch_df, *partial_sketch_dfs = (
        build_metric_sketches(compute_document_counts(documents(spark, batch)))
        for batch in (texts, texts[:70], texts[70:])
    )
    assert collect_sorted_rows(
        merge_sketches(*partial_sketch_dfs)
    ) == collect_sorted_rows(full_sketch_df)
    mean_word_lengths = [
        np.mean([len(word) for word in text.split()]) for text in texts
    ]
    actual = compute_group_quartiles(full_sketch_df).first().quartiles["word_length"]
    assert tuple(actual) == pytest.approx(
        tuple(np.quantile(mean_word_lengths, [0.25, 0.75])), rel=0.01
    )


def test_uses_source_thresholds_with_language_fallback(spark, written_plans):
    rows = [(i, generate_text(i, 80), "en", "news") for i in range(150)]
    rows += [
        (i, generate_text_with_hashtags(i), "en", "forum") for i in range(150, 170)
    ]
    rows += [(i, generate_text_with_hashtags(i), None, None) for i in range(170, 180)]
    groups = [
        ("en", "news"),
        ("en", "forum"),
        ("en", "rare"),
        (None, "rare"),
        ("rare", "rare"),
    ]
    rows += [
        (200 + i, generate_text_with_hashtags(0), *group)
        for i, group in enumerate(groups)
    ]
    corpus_df = table(spark, DOCUMENTS_SCHEMA, [(*row, None) for row in rows])
    rejected_df = evaluate_documents(corpus_df, QualityRules(min_documents=10)).where(
        "NOT kept"
    )
    assert collect_sorted_rows(rejected_df, "doc_id", "outliers") == [
        (i, ["symbols"]) for i in (200, 202, 204)
    ]
    assert not re.search("Python|Pandas|MapInArrow", "".join(written_plans))


def test_small_batch_is_evaluated_with_historical_sketches(spark):
    historical_sketches_df = build_metric_sketches(
        compute_document_counts(
            documents(spark, [generate_text(i, 80) for i in range(9)])
        )
    )
    batch_df = documents(spark, [generate_text_with_hashtags(1)])
    assert evaluate_documents(batch_df).first().kept
    assert not evaluate_documents(batch_df, earlier=historical_sketches_df).first().kept


def test_filter_preserves_passing_rows_and_columns_with_null_or_duplicate_ids(spark):
    valid_text = generate_text(1, 80)
    texts = [valid_text, valid_text, "too short", valid_text, None]
    doc_ids = [1, 1, 1, None, None]
    df = with_conflicting_columns(documents(spark, texts, doc_ids))
    filtered_df = filter_documents(df)
    assert sort_rows(filtered_df.collect()) == sort_rows(
        r for r in df.collect() if r.text == valid_text
    )


def test_empty_input_returns_no_rows(spark):
    assert filter_documents(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_reference_sql(spark, sample):
    expected = run_reference_query_on_documents(quality_verdicts, sample)
    assert_same_rows(quality_verdicts(spark, sample), expected)

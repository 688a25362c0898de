"""Tests for repeated substring detection against a brute-force sliding window count."""

import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quartermark.llm import repeats
from quartermark.llm.anchors import Segmenter
from quartermark.llm.queries import repeated_passages
from quartermark.llm.repeats import mark_repeats, remove_repeats
from quartermark.llm.run_length_index import RunLengthIndex
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

REPETITIVE_BYTES = st.lists(st.sampled_from([0, 1, 255]), max_size=30).map(bytes)


def repeated_spans(texts, min_length):
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(data[i : i + min_length]) for i in range(len(data) - min_length + 1)]
        for data in encoded
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for data, doc_hashes in zip(encoded, window_hashes, strict=True):
        repeat_mask = bytearray(len(data))
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                repeat_mask[start : start + min_length] = b"x" * min_length
        yield [run.span() for run in re.finditer(b"x+", repeat_mask)]


def assert_repeats_match_brute_force(spark, texts, min_length, doc_ids=None, **options):
    marked_rows = mark_repeats(
        documents(spark, texts, doc_ids), min_length, **options
    ).collect()
    actual = [
        (row.doc_id, row.text, list(map(tuple, row.spans))) for row in marked_rows
    ]
    expected = zip(
        doc_ids or range(len(texts)),
        texts,
        repeated_spans(texts, min_length),
        strict=True,
    )
    assert sort_rows(actual) == sort_rows(expected)


@settings(deadline=None)
@given(st.lists(REPETITIVE_BYTES, min_size=1, max_size=5))
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(strings):
    suffixes = {
        (i, offset): data[offset:]
        for i, data in enumerate(strings)
        for offset in range(len(data))
    }
    expected = {
        position: max(
            (
                len(commonprefix([suffix, other]))
                for other_position, other in suffixes.items()
                if other_position != position
            ),
            default=0,
        )
        for position, suffix in suffixes.items()
    }
    steps = RunLengthIndex.build(strings).matching_statistics()
    assert {
        (i, offset): n for step in steps for i, offset, n in zip(*step, strict=True)
    } == expected


def test_duplicate_texts_add_few_runs_to_index():
    text = generate_text(1, 300).encode()
    single_copy_runs, multi_copy_runs = (
        len(RunLengthIndex.build([text] * copies).symbols) for copies in (1, 50)
    )
    assert multi_copy_runs <= single_copy_runs + 50


@settings(deadline=None)
@given(REPETITIVE_BYTES, st.integers(1, 8), st.integers(1, 8))
def test_each_window_is_in_one_segment_and_identical_windows_share_an_anchor(
    data, window_size, reach
):
    anchor_by_window, starts = {}, []
    for block in Segmenter(window_size, min(reach, window_size)).segments(data):
        for anchor, start, size, may_self_repeat in zip(*block, strict=True):
            offsets = range(start, start + size - window_size + 1)
            assert may_self_repeat or len(
                {data[i : i + window_size] for i in offsets}
            ) == len(offsets)
            assert all(
                anchor_by_window.setdefault(data[i : i + window_size], anchor) == anchor
                for i in offsets
            )
            starts += offsets
    assert starts == list(range(len(data) - window_size + 1))


def test_matches_require_min_length_and_do_not_cross_documents(spark):
    full_text, short_text, split_text = (
        generate_text(seed, 99).encode("ascii", "ignore").decode() for seed in range(3)
    )
    texts = [
        f"<{full_text[:400]}>",
        f"[{full_text[:400]}]",
        f"<{short_text[:399]}>",
        f"[{short_text[:399]}]",
    ]
    texts += [split_text[:250], split_text[250:], split_text]
    marked_df = mark_repeats(documents(spark, texts))
    assert [
        spans for _, spans in collect_sorted_rows(marked_df, "doc_id", "spans")
    ] == [[(1, 401)]] * 2 + [[]] * 5


def test_edge_case_long_and_duplicate_rows_match_brute_force(spark):
    long_text = generate_text(1, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[32_000:33_000],
        "ab" * 3000,
        "z" * 400,
        "y" * 401,
    ]
    texts += [
        generate_text(2, 90) * 2,
        generate_text(3, 90),
        generate_text(3, 90),
        generate_text(4, 90),
        generate_text(5, 90),
    ]
    doc_ids = [*range(len(texts) - 4), 99, 99, None, None]
    assert_repeats_match_brute_force(spark, texts, 400, doc_ids)


def test_oversized_anchor_groups_are_resegmented(spark, monkeypatch):
    reach_values = []
    original_spans = repeats._RepeatFinder.spans

    def spy_spans(finder, texts, reach):
        reach_values.append(reach)
        return original_spans(finder, texts, reach)

    monkeypatch.setattr(repeats._RepeatFinder, "spans", spy_spans)
    passages = [generate_text(0, 12), generate_text(1, 5), "la " * 15]
    texts = [
        f"{generate_text(i + 9, 9)}{passages[i % 3]}{generate_text(i + 999, 9)}"
        for i in range(150)
    ]
    assert_repeats_match_brute_force(spark, texts, 40, group_bytes=150)
    assert reach_values == [30, 3, 1]


def test_removal_preserves_valid_utf8_and_other_columns(spark):
    # In UTF-8, the accented letters before the digits share a last byte; those after share a first byte.
    texts = ["aé0123456789äb", "cĩ0123456789öd", None, "untouched"]
    input_df = with_conflicting_columns(documents(spark, texts))
    cleaned_df = remove_repeats(input_df, 10)
    assert cleaned_df.columns == input_df.columns
    expected = [
        (i, text, "extra") for i, text in enumerate(["ab", "cd", None, "untouched"])
    ]
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "spans") == expected


def test_empty_input_returns_no_rows_and_zero_length_is_rejected(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        mark_repeats(documents(spark, []), 0)


def test_summary_has_deduplicated_text_as_last_column(spark, tmp_path):
    # Synthetic data. The two accented letters share their last UTF-8 byte.
    passage = generate_text(1, 99).encode("ascii", "ignore").decode()[:400]
    unique_text = generate_text(2, 99)
    texts = [
        f"<{passage}>",
        f"aé{passage}b",
        f"cĩ{passage}d",
        passage,
        unique_text,
        "",
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    summary_df = repeated_passages(spark, tmp_path)
    assert summary_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "text",
    ]
    expected = [
        (400, "<>"),
        (401, "ab"),
        (401, "cd"),
        (400, ""),
        (0, unique_text),
        (0, ""),
        (0, ""),
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(summary_df, "doc_id", "n_removed", "text")
    ] == expected
    assert collect_sorted_rows(summary_df, "doc_id", "kept_sha256")[1] == (
        1,
        sha256(b"a\xc3b").hexdigest(),
    )


def test_sample_corpus_summary_matches_brute_force(spark, sample):
    rows = read_sample_rows(sample, "documents")
    expected = []
    for row, spans in zip(
        rows, repeated_spans([row["text"] for row in rows], 400), strict=True
    ):
        remaining_bytes = bytearray(data := (row["text"] or "").encode())
        for start, end in reversed(spans):
            del remaining_bytes[start:end]
        counts = len(data), len(data) - len(remaining_bytes), len(spans)
        text = remaining_bytes.decode(errors="ignore")
        expected.append(
            (row["doc_id"], *counts, sha256(remaining_bytes).hexdigest(), text)
        )
    assert collect_sorted_rows(repeated_passages(spark, sample)) == sorted(expected)

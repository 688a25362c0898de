"""Tests that vector bin packing places every token exactly once and respects all limits."""

import json
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quartermark.llm.packing import (
    SequenceLimits,
    pack_bins_by_dot_product,
    pack_documents,
    pack_examples,
)
from quartermark.llm.queries import packed_pieces
from quartermark.llm.vocabulary import ByteBpe, read_tokenizer
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

EXAMPLES_SCHEMA = "doc_id long, input_ids array<int>, loss_mask array<boolean>"

FRAGMENTS = [
    *" \n\t\u00a0\u2028\x1c\x85aZé字😀7½'.!",
    "'s",
    "'LL",
    "ing",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_buffer(read_tokenizer(None, "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return ByteBpe().encode


def group_chunks_by_sequence(chunks):
    """Group chunks by sequence, asserting that their offsets are contiguous."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id].append(chunk)
    return list(sequences.values())


def expected_chunks(doc_id, token_ids, chunk_size):
    for start in range(0, len(token_ids), chunk_size):
        yield doc_id, start, len(token_ids), np.array(
            token_ids[start : start + chunk_size], "<u4"
        ).tobytes()


@settings(deadline=None, max_examples=500)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_token_ids_match_tokenizers_library(encode, library_ids, text):
    assert encode(text).tolist() == library_ids(text)


@pytest.mark.parametrize("unit", [" ", "ab"])
def test_very_long_runs_are_tokenized(encode, library_ids, unit):
    text = f"start {unit * 1_100_000} end"
    assert encode(text).tolist() == library_ids(text)


def test_rejects_tokenizer_with_reordered_merges(tmp_path):
    spec = json.loads(read_tokenizer(None, "byte_bpe_50k.json"))
    spec["model"]["merges"].reverse()
    (tmp_path / "reordered.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="order of its merges"):
        ByteBpe(tmp_path / "reordered.json")


def test_dot_product_packing_pairs_complementary_items():
    demands = np.array([[7, 1], [3, 1], [1, 7], [1, 3], [2, 6], [6, 2]])
    bins = pack_bins_by_dot_product(demands, np.array([10, 10]))
    assert next(bins) == [0, 2]


def test_packing_respects_all_limits_and_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(0)
    limits = SequenceLimits(tokens=100, segments=4, loss_tokens=40)
    examples = []
    for doc_id in range(600):
        prompt_length, answer_length = rng.geometric([0.06, 0.08]).tolist()
        token_ids = rng.integers(0, 70_000, prompt_length + answer_length).tolist()
        examples.append(
            (doc_id, token_ids, [False] * prompt_length + [True] * answer_length)
        )
    df = table(spark, EXAMPLES_SCHEMA, examples)
    chunks = (
        pack_examples(df, limits, pool_pieces=300).orderBy("doc_id", "start").collect()
    )
    assert chunks == collect_sorted_rows(
        pack_examples(df.repartition(7), limits, pool_pieces=300)
    )

    loads = np.array(
        [
            (
                sum(chunk.length for chunk in sequence),
                len(sequence),
                sum(sum(chunk.loss_mask) for chunk in sequence),
            )
            for sequence in group_chunks_by_sequence(chunks)
        ]
    )
    assert loads.max(axis=0).tolist() == [100, 4, 40]
    assert len(loads) <= 1.15 * (loads.sum(axis=0) / [100, 4, 40]).max()
    for doc_id, token_ids, mask in examples:
        doc_chunks = [chunk for chunk in chunks if chunk.doc_id == doc_id]
        assert (
            b"".join(chunk.ids for chunk in doc_chunks)
            == np.array(token_ids, "<u4").tobytes()
        )
        assert b"".join(chunk.loss_mask for chunk in doc_chunks) == bytes(mask)


def test_drops_null_tokens_and_defaults_missing_loss_mask_values_to_true(spark):
    examples = [
        (1, None, None),
        (2, [], [True]),
        (3, [5, None, 6, 7], [False, True, None]),
    ]
    examples += [(4, [8], None)]
    packed_df = pack_examples(table(spark, EXAMPLES_SCHEMA, examples))
    assert collect_sorted_rows(packed_df, "doc_id", "length", "loss_mask") == [
        (3, 3, b"\0\1\1"),
        (4, 1, b"\1"),
    ]


def test_packs_edge_case_long_and_duplicate_documents(spark, library_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        "unnamed",
        *["the same row"] * 200,
    ]
    doc_ids = [*range(len(EDGE_CASE_TEXTS) + 1), None, *[77] * 200]
    df = with_conflicting_columns(documents(spark, texts, doc_ids))
    chunks = pack_documents(df, pool_pieces=16).collect()
    assert all(
        sum(chunk.length for chunk in sequence) <= 2048
        for sequence in group_chunks_by_sequence(chunks)
    )
    expected = (
        chunk
        for doc_id, text in zip(doc_ids, texts, strict=True)
        for chunk in expected_chunks(doc_id, [*library_ids(text), 1], 2048)
    )
    actual = (
        (chunk.doc_id, chunk.start, chunk.doc_tokens, bytes(chunk.ids))
        for chunk in chunks
    )
    assert sort_rows(actual) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, [])).isEmpty()


def test_sample_corpus_is_fully_packed_with_little_padding(spark, sample, library_ids):
    chunks = packed_pieces(spark, sample).collect()
    expected = (
        (*metadata, zlib.crc32(data))
        for row in read_sample_rows(sample, "documents")
        for *metadata, data in expected_chunks(
            row["doc_id"], [*library_ids(row["text"]), 1], 2048
        )
    )
    actual = (
        (chunk.doc_id, chunk.start, chunk.doc_tokens, chunk.ids_crc32)
        for chunk in chunks
    )
    assert sorted(actual) == sorted(expected)
    sequence_lengths = [
        sum(chunk.length for chunk in sequence)
        for sequence in group_chunks_by_sequence(chunks)
    ]
    assert max(sequence_lengths) <= 2048 and np.mean(sequence_lengths) >= 0.99 * 2048

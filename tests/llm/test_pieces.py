"""Tests that encoding via a lookup table of distinct chunks matches SentencePiece exactly."""

import random
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor

from quartermark.llm.pieces import decode_pieces, encode_pieces
from quartermark.llm.queries import piece_round_trip
from quartermark.llm.vocabulary import read_tokenizer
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


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_proto=read_tokenizer(None, "piece_bpe_32k.model")
    )


@pytest.mark.parametrize("block_bytes", [1 << 24, 20_000])
def test_edge_case_long_and_duplicate_rows_match_sentencepiece(
    spark, library, block_bytes
):
    rng = random.Random(0)
    fragments = [
        *"   ▁\n\t\x00aé字😀ﬁ7\ufffd\ufeff",
        " " * 17,
        "the",
        "<s>",
        "<0x0A>",
        "<unk>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2000)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(1, 40_000),
        "ab" * 20_000,
        " " * 5000,
        "twice",
        "twice",
    ]
    doc_ids = [i % 1500 // 2 or None for i in range(len(texts))]
    df = with_conflicting_columns(documents(spark, texts, doc_ids))
    actual = decode_pieces(encode_pieces(df, block_bytes=block_bytes)).collect()
    encoded = [library.encode(text or "") for text in texts]
    expected = sort_rows(
        zip(doc_ids, encoded, map(library.decode, encoded), strict=True)
    )
    assert sort_rows(actual) == expected
    assert sort_rows(encode_pieces(df, round_trip=True).collect()) == expected


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_null_input_returns_no_token_ids(spark, texts):
    assert collect_sorted_rows(encode_pieces(documents(spark, texts))) == [
        (i, []) for i in range(len(texts))
    ]


def test_decoding_null_and_unknown_ids(spark, library):
    token_ids = library.encode("word")
    rows = [(0, None), (1, [None, *token_ids]), (2, [-1, 10**6])]
    encoded_df = table(spark, "doc_id long, ids array<int>", rows)
    decoded = collect_sorted_rows(decode_pieces(encoded_df), "doc_id", "text")
    assert decoded == [
        (0, ""),
        (1, "word"),
        (2, library.decode([library.unk_id()] * 2)),
    ]


@pytest.mark.parametrize(
    "method, result, message",
    [("id_to_piece", "of▁the", "cross"), ("normalize", "a", "as it is")],
)
def test_rejects_model_that_cannot_encode_chunks_independently(
    spark, monkeypatch, method, result, message
):
    monkeypatch.setattr(SentencePieceProcessor, method, lambda *_: result)
    with pytest.raises(ValueError, match=message):
        encode_pieces(documents(spark, ["text"]))


def test_sample_corpus_summary_matches_sentencepiece(spark, sample, library):
    expected = []
    for row in read_sample_rows(sample, "documents"):
        token_ids = library.encode(row["text"] or "")
        texts = ",".join(map(str, token_ids)), library.decode(token_ids)
        digests = (sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert collect_sorted_rows(piece_round_trip(spark, sample)) == sorted(expected)

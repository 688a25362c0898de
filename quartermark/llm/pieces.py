"""SentencePiece encoding via a lookup table of distinct chunks, and the matching decoding.

A chunk is a run of whitespace markers plus the following word. If no piece in the model spans from
a word into a marker, a text's token ids are the concatenation of its chunks' ids. Each distinct
chunk in the corpus is therefore tokenized once, and its ids are joined back to every occurrence:

1. Documents are hash-partitioned into blocks, and each block deduplicates its chunks. Even the most
   frequent word is then shuffled only once per block.
2. Each block's chunks are hash-partitioned into one request per lookup table shard. A shard
   tokenizes the chunks it has not yet cached and returns their ids in request order.
3. Each block is cogrouped with its responses and maps the ids back to its chunk positions.

Texts, requests and responses are shuffled as compressed blobs, since one row per word would be
several times the size of the corpus.
"""

import math
import os
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quartermark.llm.batches import Rows, map_rows, map_sorted_rows
from quartermark.llm.rows import text_or_empty
from quartermark.llm.vocabulary import read_tokenizer

# Target bytes of text per block, counting `_ROW_BYTES` of overhead for each row.
BLOCK_BYTES = 16 << 20
_ROW_BYTES = 64

_BATCH_ROWS = 256
_DEFAULT_MODEL = "piece_bpe_32k.model"
_WORD_BOUNDARY_MARKER = "▁"

# Delimits the chunks in a request. This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"

# Probe text that would be changed by any normalization other than replacing spaces with markers.
_NORMALIZATION_PROBE = "  Ａ ﬁ\t\u00a0e\u0301\n "


def encode_pieces(
    documents: DataFrame,
    model_path: str | os.PathLike | None = None,
    block_bytes: int = BLOCK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each row's text with SentencePiece, returning (``doc_id``, ``ids``) without BOS or EOS.

    ``round_trip`` also adds the decoded ``text``, as in ``decode_pieces``. Decoding runs in the
    same task to avoid sending all token ids to a second Python process.

    Texts are encoded in full; null or empty text produces no tokens. Document ids may be null or
    non-unique, duplicate rows are preserved, other columns are ignored, and empty input gives empty
    output. ``block_bytes`` limits memory per task and does not affect the result. Raises ValueError
    if the model has pieces that span word boundaries or if its normalization rewrites the text.
    """
    model = read_tokenizer(model_path, _DEFAULT_MODEL)
    processor = SentencePieceProcessor(model_proto=model)
    _check_chunks_are_independent(processor)
    end = np.min_scalar_type(processor.vocab_size()).type(processor.vocab_size())

    text = text_or_empty()
    (total_bytes,) = documents.agg(
        F.sum(F.octet_length(text).cast("long") + _ROW_BYTES)
    ).first()
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    blocks = shards = max(math.ceil((total_bytes or 0) / block_bytes), parallelism)
    normalized = F.concat(
        F.lit(" "),
        F.replace(F.make_valid_utf8(text), F.lit(_WORD_BOUNDARY_MARKER), F.lit(" ")),
    )
    texts = documents.select(
        F.pmod(F.xxhash64("doc_id", text), F.lit(blocks)).alias("block"),
        F.col("doc_id").cast("long"),
        F.when(text == "", text).otherwise(normalized).cast("binary"),
    )
    texts = map_rows(texts, _compress, "block long, doc_id long, marked binary")
    by_block = texts.repartition("block").groupBy("block")

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_shard_requests(block, shards)

    def assemble(block: pa.Table, responses: pa.Table) -> pa.Table:
        ids = _assemble_token_ids(block, responses, shards, end)
        pa.default_memory_pool().release_unused()
        columns = {"doc_id": block["doc_id"], "ids": ids}
        if round_trip:
            columns["text"] = _decode(SentencePieceProcessor(model_proto=model), ids)
        return pa.Table.from_batches(pa.table(columns).to_batches(_BATCH_ROWS))

    shard_requests = by_block.applyInArrow(
        build_requests, "shard long, asker long, chunks binary"
    )
    encode = partial(_encode_chunks, model=model, end=end)
    shard_responses = map_sorted_rows(
        shard_requests, ["shard"], [], encode, "shard long, asker long, ids binary"
    )
    cogrouped = by_block.cogroup(shard_responses.groupBy("asker"))
    schema = "doc_id long, ids array<int>" + (", text string" if round_trip else "")
    return cogrouped.applyInArrow(assemble, schema)


def decode_pieces(
    encoded: DataFrame, model_path: str | os.PathLike | None = None
) -> DataFrame:
    """Add or replace ``text`` with the SentencePiece decoding of ``ids``, preserving other columns.

    Null or empty ``ids`` decode to an empty string, and null elements are skipped.
    Out-of-vocabulary ids are mapped to the unknown token.
    """
    model = read_tokenizer(model_path, _DEFAULT_MODEL)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        return (_decode(processor, batch) for batch in batches)

    return encoded.withColumn("text", decode(F.col("ids").cast("array<int>")))


class _Chunks:
    """Dictionary-encoded chunks of a block's texts.

    The dictionary is sorted by shard and chunk bytes, so it is deterministic across reads.
    """

    def __init__(self, block: pa.Table, shards: int):
        decompress = zstandard.ZstdDecompressor().decompress
        texts = pa.array(
            (decompress(text.as_py()) for text in block["marked"]), pa.large_binary()
        )
        _, text_offsets, data = texts.buffers()
        text_offsets = np.frombuffer(text_offsets, np.int64, len(texts) + 1)
        is_space = np.frombuffer(data, np.uint8, text_offsets[-1]) == ord(" ")
        is_boundary = np.zeros(len(is_space) + 1, bool)
        is_boundary[1:-1] = is_space[1:] > is_space[:-1]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(chunk_offsets), data]
        encoded = pa.Array.from_buffers(
            texts.type, len(chunk_offsets) - 1, buffers
        ).dictionary_encode()

        hashes = np.fromiter(
            (zlib.crc32(chunk) for chunk in _iter_values(encoded.dictionary)), np.int64
        )
        distinct = pa.table({"shard": hashes % shards, "chunk": encoded.dictionary})
        order = pc.sort_indices(
            distinct, [("shard", "ascending"), ("chunk", "ascending")]
        )
        self.distinct = distinct.take(order)
        self.positions = pc.inverse_permutation(order.cast(pa.int32())).take(
            encoded.indices
        )
        self.text_edges = np.searchsorted(chunk_offsets, text_offsets)


def _check_chunks_are_independent(processor: SentencePieceProcessor) -> None:
    pieces = map(processor.id_to_piece, range(processor.vocab_size()))
    if any(
        _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER) for piece in pieces
    ):
        raise ValueError(
            "the model has pieces that cross from a word into a white-space marker"
        )
    expected = f" {_NORMALIZATION_PROBE}".replace(" ", _WORD_BOUNDARY_MARKER)
    if processor.normalize(_NORMALIZATION_PROBE) != expected:
        raise ValueError(
            "the model must keep text as it is and put one marker in front"
        )


def _compress(texts: Rows) -> Rows:
    compress = zstandard.ZstdCompressor().compress
    return ((block, doc_id, compress(text)) for block, doc_id, text in texts)


def _build_shard_requests(block: pa.Table, shards: int) -> pa.Table:
    distinct = _Chunks(block, shards).distinct
    shard_ids, starts, sizes = np.unique(
        distinct["shard"], return_index=True, return_counts=True
    )
    shard_chunks = (
        distinct["chunk"].slice(*span).to_pylist()
        for span in zip(starts, sizes, strict=True)
    )
    payloads = pa.array(
        [zstandard.compress(_SEPARATOR.join(chunks)) for chunks in shard_chunks],
        pa.binary(),
    )
    block_ids = pa.repeat(block["block"][0], len(shard_ids))
    return pa.table({"shard": shard_ids, "asker": block_ids, "chunks": payloads})


def _encode_chunks(lists: Rows, model: bytes, end: np.unsignedinteger) -> Rows:
    """Encode the chunks in each request, terminating each chunk's ids with the ``end`` sentinel."""
    processor = SentencePieceProcessor(model_proto=model)
    encoded_marker = np.array(
        [processor.piece_to_id(_WORD_BOUNDARY_MARKER), end], end.dtype
    ).tobytes()
    for shard, requests in groupby(lists, itemgetter(0)):
        cache = {b" ": encoded_marker}
        for _, block_id, payload in requests:
            chunks = zstandard.decompress(payload).split(_SEPARATOR)
            uncached = [chunk for chunk in chunks if chunk not in cache]
            # Strip each chunk's first marker because SentencePiece prepends it again.
            encoded = processor.encode([chunk[1:] for chunk in uncached], num_threads=1)
            for chunk, ids in zip(uncached, encoded, strict=True):
                cache[chunk] = np.array([*ids, end], end.dtype).tobytes()
            yield shard, block_id, zstandard.compress(
                b"".join(map(cache.__getitem__, chunks))
            )


def _assemble_token_ids(
    block: pa.Table, responses: pa.Table, shards: int, end: np.unsignedinteger
) -> pa.Array:
    chunks = _Chunks(block, shards)
    payloads = responses.sort_by("shard")["ids"].to_pylist()
    stream = np.frombuffer(b"".join(map(zstandard.decompress, payloads)), end.dtype)
    end_positions = np.flatnonzero(stream == end)
    offsets = np.append(0, end_positions - np.arange(len(end_positions)))
    chunk_tokens = pa.ListArray.from_arrays(offsets, stream[stream != end]).take(
        chunks.positions
    )
    offsets = chunk_tokens.offsets.take(chunks.text_edges)
    ids = chunk_tokens.values.cast(pa.int32())
    return pa.ListArray.from_arrays(offsets, ids)


def _decode(processor: SentencePieceProcessor, encoded: pa.Array) -> pa.Array:
    def decode_row(ids: pa.ListScalar) -> str:
        values = ids.values.drop_null().to_numpy() if ids.is_valid else ()
        if not len(values):
            return ""
        in_vocab = (values >= 0) & (values < processor.vocab_size())
        return processor.decode(np.where(in_vocab, values, processor.unk_id()))

    return pa.array(map(decode_row, encoded), pa.string(), size=len(encoded))


def _iter_values(array: pa.Array, batch_size: int = 1 << 16) -> Iterator[bytes]:
    for start in range(0, len(array), batch_size):
        yield from array.slice(start, batch_size).to_numpy(zero_copy_only=False)

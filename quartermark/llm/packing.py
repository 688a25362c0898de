"""Pack examples into training sequences under multiple constraints (vector bin packing).

Examples are hash-partitioned into pools, which also mixes the sources. Within a pool, each sequence
is filled greedily with the piece that has the largest weighted dot product with the remaining
capacity (Panigrahy et al., "Heuristics for vector bin packing", 2011). A pool produces hundreds of
sequences, so its partially filled last sequence adds little overhead.
"""

import math
import os
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import batched, count, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermark.llm.batches import Rows, map_rows
from quartermark.llm.rows import text_or_empty
from quartermark.llm.vocabulary import ByteBpe

# Target number of pieces per pool. Much larger pools are packed in multiple batches.
POOL_PIECES = 4096

_BYTES_PER_TOKEN = 3
_PIECE_SCHEMA = """doc_id long, start long, length long, loss_tokens long, doc_tokens long,
    sequence_id long, offset long, ids binary, loss_mask binary"""


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, pieces and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 32
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("all limits must be positive")


DEFAULT_LIMITS = SequenceLimits()


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    loss_tokens: int
    doc_tokens: int
    ids: bytes
    loss_mask: bytes


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = DEFAULT_LIMITS,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Pack tokenized examples (``doc_id``, ``input_ids``, ``loss_mask``) into sequences.

    Returns one row per piece. A piece is a slice of ``length`` tokens beginning at ``start`` in an
    example of ``doc_tokens`` tokens, placed at ``offset`` in sequence ``sequence_id``. ``ids`` are
    little-endian 32-bit integers, and ``loss_mask`` has one byte per token. An example is split
    only if it exceeds a limit on its own.

    Null tokens are dropped, and null or empty examples produce no pieces. Tokens without a mask
    value count towards the loss. Document ids may be null or non-unique, duplicate rows are each
    packed, and ties are broken by the smaller id. Other columns are ignored. The result does not
    depend on the input partitioning.
    """
    tokens = F.coalesce(F.col("input_ids").cast("array<int>"), F.array())
    mask = F.col("loss_mask").cast("array<boolean>")
    aligned_mask = F.transform(
        tokens,
        lambda token, i: F.when(
            token.isNotNull(), F.coalesce(F.get(mask, i), F.lit(True))
        ),
    )
    content = F.struct(
        F.array_compact(tokens).alias("ids"),
        F.array_compact(aligned_mask).alias("mask"),
    )
    return _pack(
        examples, content, F.size(tokens), _extract_tokens, limits, pool_pieces
    )


def pack_documents(
    documents: DataFrame,
    limits: SequenceLimits = DEFAULT_LIMITS,
    end_id: int = 1,
    tokenizer_path: str | os.PathLike | None = None,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Tokenize (``doc_id``, ``text``) rows and pack them as in ``pack_examples``.

    Each text is tokenized in full and terminated with ``end_id``. All tokens count towards the
    loss, and null text is treated as empty. Tokenization runs after the only shuffle.
    """
    tokenize = partial(_tokenize_text, tokenizer=ByteBpe(tokenizer_path), end_id=end_id)
    estimated_tokens = F.octet_length(text_or_empty()) / _BYTES_PER_TOKEN
    return _pack(
        documents,
        text_or_empty(),
        F.ceil(estimated_tokens),
        tokenize,
        limits,
        pool_pieces,
    )


def pack_bins_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> Iterator[list[int]]:
    """Greedily pack the rows of ``demands`` into bins, yielding the row indices of each bin.

    No single item may exceed ``capacity``. Dimensions are normalized by capacity and weighted by
    total demand, so the most constrained dimension has the highest weight.
    """
    normalized = demands / capacity
    weighted = normalized * normalized.sum(axis=0) / capacity
    by_dimension = np.ascontiguousarray(demands.T)
    unassigned = np.ones(len(demands), bool)
    while unassigned.any():
        remaining_capacity = capacity
        fits = unassigned.copy()
        bin_items = []
        while fits.any():
            best = int(np.where(fits, weighted @ remaining_capacity, -1).argmax())
            bin_items.append(best)
            remaining_capacity = remaining_capacity - demands[best]
            unassigned[best] = fits[best] = False
            fits &= (by_dimension <= remaining_capacity[:, None]).all(axis=0)
        yield bin_items


def _pack(
    examples: DataFrame,
    content: Column,
    estimated_tokens: Column,
    tokenize: Callable,
    limits: SequenceLimits,
    pool_pieces: int,
) -> DataFrame:
    num_rows, num_tokens = examples.agg(F.count("*"), F.sum(estimated_tokens)).first()
    estimated_pieces = num_rows + (num_tokens or 0) / min(
        limits.tokens, limits.loss_tokens
    )
    num_pools = max(1, math.ceil(estimated_pieces / pool_pieces))
    pooled = examples.select(F.col("doc_id").cast("long"), content.alias("content"))
    pooled = pooled.select(
        F.pmod(F.xxhash64("doc_id", "content"), F.lit(num_pools)).alias("pool"), "*"
    )
    capacity = np.array(astuple(limits))
    pack = partial(
        _pack_pools, tokenize=tokenize, capacity=capacity, at_once=2 * pool_pieces
    )
    # Assign pools to partitions round-robin. Hashing would give some tasks several times the load.
    num_partitions = min(
        num_pools, int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    pooled = pooled.repartitionById(num_partitions, F.col("pool").cast("int"))
    return map_rows(pooled.sortWithinPartitions(*pooled.columns), pack, _PIECE_SCHEMA)


def _pack_pools(
    rows: Rows, tokenize: Callable, capacity: np.ndarray, at_once: int
) -> Rows:
    for pool, pool_rows in groupby(rows, itemgetter(0)):
        splits = (
            piece
            for _, doc_id, content in pool_rows
            for piece in _split_example(doc_id, *tokenize(content), capacity)
        )
        sequence_ids = count(pool << 32)
        for pieces in batched(splits, at_once):
            demands = np.array(
                [(piece.length, 1, piece.loss_tokens) for piece in pieces]
            )
            for piece_indices in pack_bins_by_dot_product(demands, capacity):
                sequence_id, offset = next(sequence_ids), 0
                for piece in map(pieces.__getitem__, piece_indices):
                    *metadata, ids, loss_mask = piece
                    yield *metadata, sequence_id, offset, ids, loss_mask
                    offset += piece.length


def _split_example(
    doc_id: int | None, ids: np.ndarray, mask: np.ndarray, capacity: np.ndarray
) -> Iterator[_Piece]:
    """Split an example into the longest pieces that each fit in an empty sequence."""
    max_tokens, _, max_loss_tokens = capacity
    loss_prefix_sum = np.concatenate(([0], np.cumsum(mask)))
    start = 0
    while start < len(ids):
        loss_limit_end = (
            np.searchsorted(
                loss_prefix_sum, loss_prefix_sum[start] + max_loss_tokens, side="right"
            )
            - 1
        )
        end = min(start + max_tokens, loss_limit_end)
        loss_tokens = loss_prefix_sum[end] - loss_prefix_sum[start]
        data = ids[start:end].astype("<u4").tobytes(), mask[start:end].tobytes()
        yield _Piece(doc_id, start, end - start, loss_tokens, len(ids), *data)
        start = end


def _extract_tokens(content: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.array(content["ids"], np.int32), np.array(content["mask"], bool)


def _tokenize_text(
    text: str, tokenizer: ByteBpe, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    ids = np.append(tokenizer.encode(text), end_id)
    return ids, np.ones(len(ids), bool)

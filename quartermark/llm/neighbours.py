"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

Each vector is hashed to one bucket per table, and each query to the buckets it probes. Buckets are
split into cells of bounded size, each of which reranks its candidates exactly and emits only the
top k. The number of rotations per table and the number of probes are tuned on the data: a bounded
sample of the queries is searched by brute force, and the cheapest configuration that reaches the
target recall on that sample is used.

Each hash table shuffles a copy of the vectors, so tables are processed in sequential batches and
each batch leaves only its top candidates on disk.
"""

import logging
import math
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermark.llm.cross_polytope import CrossPolytope
from quartermark.llm.rows import bounded_sample
from quartermark.llm.scratch import Scratch, store
from quartermark.operators.lineage import broadcast_if_small

# Shuffling a query to one more bucket costs about as much as comparing it with this many vectors.
_PROBE_COST = 200

# Upper bound on the rounding difference between a matrix-product cosine and the exact score.
_ROUNDING_TOLERANCE = 1e-9

_QUERY_BATCH_SIZE = 128
_CELL_KEYS = ["bucket", "vector_block", "query_block"]
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Search settings. ``recall`` is the target recall on up to ``sample_queries`` queries.

    ``cell_rows`` limits memory per task and ``tables_at_once`` limits shuffle files on disk.
    Neither affects the result.
    """

    tables: int = 8
    recall: float = 0.97
    sample_queries: int = 256
    cell_rows: int = 2048
    tables_at_once: int = 2


DEFAULT_SETTINGS = SearchSettings()


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each query's approximate top ``k`` as (``query_id``, ``rank``, ``vec_id``, ``score``).

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches
    its own id, and gets fewer than ``k`` rows only if there are fewer candidates. The score is the
    double-precision cosine similarity of the input vectors, with ties broken by the smaller id.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has a null or
    non-finite component. Rows are deduplicated by id, keeping the greatest vector. Short vectors
    are zero-padded. If either input is empty, the result is empty.
    """
    with Scratch(embeddings.sparkSession, "neighbours") as scratch:
        # Among identical vectors, only the k smallest ids other than the query's can be returned.
        duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
        candidates = (
            _prepare_vectors(embeddings)
            .withColumn("copy", duplicate_rank)
            .where(F.col("copy") <= k + 1)
        )
        vectors = scratch.store(candidates.drop("copy"))
        query_vectors = scratch.store(_prepare_vectors(queries))
        (dimension,) = vectors.union(query_vectors).agg(F.max(F.size("vector"))).first()
        exact_index = CrossPolytope(dimension or 1)
        search = partial(
            _search_index, vectors, k=k, settings=settings, scratch=scratch
        )

        sample = scratch.store(
            bounded_sample(query_vectors, settings.sample_queries, "id")
        )
        ground_truth = search(sample, exact_index).join(
            sample.toDF("query_id", "query"), "query_id"
        )
        ground_truth = (
            F.broadcast(ground_truth)
            .join(vectors.toDF("vec_id", "vector"), "vec_id")
            .toArrow()
        )
        matches = scratch.store(
            search(
                query_vectors,
                _tune_index(exact_index, ground_truth, vectors.count(), settings),
            )
        )

        complete_ids = matches.where(F.col("rank") == k).select("query_id")
        fallback_queries = scratch.store(
            query_vectors.join(complete_ids.toDF("id"), "id", "left_anti")
        )
        if not fallback_queries.isEmpty():
            matches = matches.join(complete_ids, "query_id", "left_semi").union(
                search(fallback_queries, exact_index)
            )
        return store(matches, "nearest")


def _prepare_vectors(df: DataFrame) -> DataFrame:
    is_float32 = dict(df.select("embedding").dtypes).get("embedding") == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    by_id = df.where(is_valid).groupBy(F.col("vec_id").cast("long").alias("id"))
    return by_id.agg(F.max(vector).alias("vector"))


def _tune_index(
    exact_index: CrossPolytope,
    ground_truth: pa.Table,
    num_vectors: int,
    settings: SearchSettings,
) -> CrossPolytope:
    """Return the cheapest index that reaches the target recall on the ground-truth pairs."""
    axes, options = exact_index.axes, []
    queries, vectors = (
        _to_scaled_matrix(ground_truth[side], exact_index.dimension)
        for side in ("query", "vector")
    )
    if not len(queries):
        return exact_index
    for hashes in range(1, max(1, int(math.log(num_vectors, axes))) + 1):
        index = replace(exact_index, tables=settings.tables, hashes=hashes, probes=axes)
        hits = (
            index.probe_sequences(queries) == index.buckets(vectors)[:, :, None]
        ).any(axis=1)
        recalls = np.maximum.accumulate(hits, axis=1).mean(axis=0)
        if recalls[-1] >= settings.recall:
            probes = int(np.argmax(recalls >= settings.recall)) + 1
            cost = probes * (_PROBE_COST + num_vectors / axes**hashes)
            options.append(
                (cost, hashes, replace(index, probes=probes), recalls[probes - 1])
            )
    *_, index, recall = min(options)
    logging.getLogger(__name__).info(
        "%s has a recall of %.3f on the sample", index, recall
    )
    return index


def _search_index(
    vectors: DataFrame,
    queries: DataFrame,
    index: CrossPolytope,
    k: int,
    settings: SearchSettings,
    scratch: Scratch,
) -> DataFrame:
    def assign_buckets(df: DataFrame, hash_fn) -> DataFrame:
        return df.withColumn(
            "bucket", F.explode_outer(_buckets(hash_fn, index.dimension))
        )

    def find_skewed_buckets(df: DataFrame, side: str) -> DataFrame:
        num_blocks = F.ceil(F.count("*") / settings.cell_rows).alias(f"{side}_blocks")
        return df.groupBy("bucket").agg(num_blocks).where(F.col(f"{side}_blocks") > 1)

    vector_skew = find_skewed_buckets(assign_buckets(vectors, index.buckets), "vector")
    query_skew = find_skewed_buckets(
        assign_buckets(queries, index.probe_sequences), "query"
    )
    skewed_buckets = broadcast_if_small(vector_skew.join(query_skew, "bucket", "full"))

    def group_by_cell(df: DataFrame, this_side: str, other_side: str):
        num_blocks, num_other_blocks = (
            F.coalesce(f"{side}_blocks", F.lit(1)) for side in (this_side, other_side)
        )
        salted = df.join(skewed_buckets, "bucket", "left").select(
            *df.columns,
            F.pmod(F.xxhash64("id"), num_blocks).alias(f"{this_side}_block"),
            F.explode(F.sequence(F.lit(0), num_other_blocks - 1)).alias(
                f"{other_side}_block"
            ),
        )
        return salted.groupBy(*_CELL_KEYS)

    def rerank(cell_queries: pa.Table, cell_vectors: pa.Table) -> pa.Table:
        return _rerank(cell_queries, cell_vectors, index.dimension, k)

    def search_tables(tables: CrossPolytope) -> DataFrame:
        probes = group_by_cell(
            assign_buckets(queries, tables.probe_sequences), "query", "vector"
        )
        entries = group_by_cell(
            assign_buckets(vectors, tables.buckets), "vector", "query"
        )
        return scratch.store(
            _select_top_k(
                probes.cogroup(entries).applyInArrow(rerank, _MATCH_SCHEMA), k
            )
        )

    return _select_top_k(
        reduce(
            DataFrame.union, map(search_tables, index.parts(settings.tables_at_once))
        ),
        k,
    )


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    # A pair found in several tables always has the same score, so its duplicates share a dense rank.
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = pairs.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k).distinct()


def _buckets(hash_fn, dimension: int) -> Column:
    @F.arrow_udf("array<long>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        codes = hash_fn(_to_scaled_matrix(vectors, dimension))
        offsets = np.arange(len(codes) + 1) * math.prod(codes.shape[1:])
        return pa.ListArray.from_arrays(offsets, codes.ravel())

    return hash_vectors("vector")


def _rerank(
    cell_queries: pa.Table, cell_vectors: pa.Table, dimension: int, k: int
) -> pa.Table:
    """Return the top k vectors for each query within a single cell."""
    vec_ids = cell_vectors["id"].to_numpy()
    vectors = _to_scaled_matrix(cell_vectors["vector"], dimension)
    norms = np.linalg.norm(vectors, axis=1)
    matches = [(vec_ids[:0], vec_ids[:0], norms[:0])]
    for batch in (
        cell_queries.to_batches(_QUERY_BATCH_SIZE) if len(cell_vectors) else ()
    ):
        query_ids, queries = batch["id"].to_numpy(), _to_scaled_matrix(
            batch["vector"], dimension
        )
        query_norms = np.linalg.norm(queries, axis=1)
        is_not_self = query_ids[:, None] != vec_ids
        approx_scores = np.where(
            is_not_self, queries @ vectors.T / np.outer(query_norms, norms), -np.inf
        )
        kth = max(len(vectors) - k, 0)
        threshold = (
            np.partition(approx_scores, kth, axis=1)[:, [kth]] - _ROUNDING_TOLERANCE
        )
        query_idx, vector_idx = np.nonzero(is_not_self & (approx_scores >= threshold))

        # Sum in a fixed order so that a pair gets an identical score in every cell.
        dot_products = sum(
            queries[query_idx, axis] * vectors[vector_idx, axis]
            for axis in range(dimension)
        )
        scores = dot_products / (query_norms[query_idx] * norms[vector_idx])
        order = np.lexsort((vec_ids[vector_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        matches.append(
            (query_ids[query_idx[top_k]], vec_ids[vector_idx[top_k]], scores[top_k])
        )
    columns = [np.concatenate(parts) for parts in zip(*matches, strict=True)]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Convert vectors to float64 rows, scaled by powers of two to avoid overflow when squaring."""
    matrix = np.zeros((len(vectors), dimension))
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(dimension) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])

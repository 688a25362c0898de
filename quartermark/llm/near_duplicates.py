"""Group near-duplicate documents using LSH banding over HyperMinHash sketches.

Documents with identical shingle sets are first deduplicated to one representative. Sets whose
sketches share a band hash to the same bucket, where ``bucket_links`` estimates and verifies their
similarity. The groups are the connected components of the resulting edges.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from quartermark.llm.batches import Rows, map_rows
from quartermark.llm.bucket_links import (
    BLOCK_SHINGLES,
    find_cross_component_edges,
    find_pivot_edges,
)
from quartermark.llm.components import connected_components, relabel
from quartermark.llm.hyperminhash import LshBanding, sketch
from quartermark.llm.rows import (
    nest_columns,
    fingerprint,
    unnest_columns,
    text_or_empty,
)
from quartermark.llm.scratch import Scratch, store
from quartermark.llm.shingles import Similarity

DEFAULT_SIMILARITY = Similarity()


def near_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Assign each row of ``documents`` (``doc_id``, ``text``) to a near-duplicate group.

    Returns ``key``, ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``kept``, which is true for exactly one row per group, the one with that id.
    ``block_shingles`` bounds per-task memory and does not affect the result.

    Texts are compared in full. A text that is null or has no words forms its own group. Null ids
    sort last; rows that share an id are separate documents, and identical rows are duplicates.
    Other columns are ignored, and empty input produces empty output.
    """
    texts = documents.select(
        fingerprint("doc_id", "text").alias("key"),
        F.col("doc_id").cast("long"),
        text_or_empty().cast("binary").alias("data"),
    )
    compute_signatures = partial(
        _compute_signatures,
        similarity=similarity,
        banding=LshBanding(similarity.threshold),
    )
    schema = "key binary, doc_id long, size long, set binary, sketch binary, buckets array<long>"
    with Scratch(documents.sparkSession, "near-duplicates") as scratch:
        signatures = map_rows(texts, compute_signatures, schema)
        nodes = scratch.store(
            signatures.withColumn("node", F.monotonically_increasing_id())
        )
        shingle_sets = scratch.store(_deduplicate_shingle_sets(nodes))
        members = scratch.store(_find_candidate_buckets(shingle_sets, scratch))
        candidates = scratch.store(
            shingle_sets.join(members, "node", "left_semi")
            .join(texts.select("key", "data"), "key")
            .dropDuplicates(["node"])
        )
        edges = find_pivot_edges(members, candidates, similarity, scratch)
        pivot_components = scratch.store(connected_components(edges, scratch))
        edges = find_cross_component_edges(
            members, candidates, pivot_components, similarity, block_shingles, scratch
        )
        merged_components = connected_components(edges, scratch)
        labels = shingle_sets.select("set", F.col("node").alias("component"))
        labels = relabel(
            relabel(labels, "component", pivot_components),
            "component",
            merged_components,
        )
        return store(_assign_group_ids(nodes, labels, scratch), "near-duplicate-groups")


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the ``kept`` row of each group from ``near_duplicate_groups``, preserving all columns.

    Rows with the same id and text are deduplicated even if they have no words.
    """
    retained_keys = (
        near_duplicate_groups(documents, similarity).where("kept").select("key")
    )
    nested = nest_columns(documents, key=fingerprint("doc_id", "text"))
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.to_json("row")))
    )
    deduplicated = nested.withColumn("place", row_number).where(F.col("place") == 1)
    return unnest_columns(deduplicated.join(retained_keys.distinct(), "key"))


def _deduplicate_shingle_sets(nodes: DataFrame) -> DataFrame:
    representative = F.min_by(
        F.struct("node", "key", "size", "sketch", "buckets"), "node"
    ).alias("first")
    return (
        nodes.where(F.col("size") > 0)
        .groupBy("set")
        .agg(representative)
        .select("set", "first.*")
    )


def _find_candidate_buckets(shingle_sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (bucket, node, size, crowd) for buckets whose member count (``crowd``) exceeds one."""
    members = shingle_sets.select(F.explode("buckets").alias("bucket"), "node", "size")
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("crowd"))
    return members.join(scratch.store(bucket_sizes.where(F.col("crowd") > 1)), "bucket")


def _assign_group_ids(
    nodes: DataFrame, labels: DataFrame, scratch: Scratch
) -> DataFrame:
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "node"
    )
    labelled = scratch.store(
        nodes.join(labels, "set", "left").select(
            sort_key.alias("order"),
            "size",
            F.coalesce("component", "node").alias("component"),
        )
    )
    representatives = labelled.groupBy("component").agg(F.min("order").alias("first"))
    return labelled.join(scratch.store(representatives), "component").select(
        "order.key",
        "order.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("order.node") == F.col("first.node")).alias("kept"),
    )


def _compute_signatures(
    texts: Rows, similarity: Similarity, banding: LshBanding
) -> Rows:
    for key, doc_id, data in texts:
        hashes = similarity.hashes(data)
        registers = sketch(hashes)
        buckets = banding.keys(registers) if len(hashes) else None
        yield key, doc_id, len(hashes), xxh3_128_digest(
            hashes
        ), registers.tobytes(), buckets

"""Find verified similarity edges between shingle sets that share an LSH bucket of any size.

``members`` has the columns (bucket, node, size, crowd), where ``crowd`` is the bucket's member
count. ``candidates`` holds each node's ``size``, ``sketch``, ``buckets`` and text ``data``. Two
members get an edge if they pass the sketch-based Jaccard filter and then an exact comparison of
the full sets. Buckets are never truncated or exploded into one row per pair:

1. Compare each member with the bucket's pivot, its most central member. This takes linear time
   and connects typical duplicate groups of any size.
2. In buckets that still span multiple components, prune members with too many unique shingles
   (those found in no other member) to reach the threshold. This also takes linear time, and it
   removes texts that only share boilerplate.
3. Compare the remaining members in tiles of bounded size, skipping pairs within the largest
   component.
"""

from functools import cache, partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartermark.llm.batches import Rows, map_rows, map_sorted_rows
from quartermark.llm.components import relabel
from quartermark.llm.hyperminhash import REGISTERS, may_reach_threshold
from quartermark.llm.scratch import Scratch
from quartermark.llm.shingles import Similarity

# A tile pairs two blocks of about this many shingles. Each text counts as at least `_MIN_WEIGHT`.
BLOCK_SHINGLES = 200_000
_MIN_WEIGHT = 200

_TILE_KEYS = ["bucket", "low", "high"]
_EDGE_SCHEMA = "left long, right long"


def find_pivot_edges(
    members: DataFrame, candidates: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Return verified edges (left, right) between each bucket's members and its pivot."""

    def join_node_columns(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in ("left", "right"):
            renamed = (F.col(name).alias(f"{side}_{name}") for name in columns)
            pairs = pairs.join(
                candidates.select(F.col("node").alias(side), *renamed), side
            )
        return pairs.select("left", "right", *pairs.columns[2:])

    # Use the most central member as the pivot: an original shares more bands with its edited
    # copies than they share with each other.
    scored = members.withColumn(
        "reach", F.sum("crowd").over(Window.partitionBy("node"))
    )
    pivots = scored.groupBy("bucket").agg(
        F.max(F.struct("reach", "node")).node.alias("right")
    )
    with_pivots = members.join(scratch.store(pivots), "bucket")
    pairs = with_pivots.select(F.col("node").alias("left"), "right")
    pairs = join_node_columns(
        pairs.where(F.col("left") != F.col("right")).distinct(), "sketch", "size"
    )
    screened = map_rows(
        pairs, partial(_screen_pairs, threshold=similarity.threshold), _EDGE_SCHEMA
    )
    verify = partial(_verify_pairs, similarity=similarity)
    return map_rows(join_node_columns(screened, "data"), verify, _EDGE_SCHEMA)


def find_cross_component_edges(
    members: DataFrame,
    candidates: DataFrame,
    components: DataFrame,
    similarity: Similarity,
    block_shingles: int,
    scratch: Scratch,
) -> DataFrame:
    """Return enough edges (left, right) to merge all ``components`` that have matching members."""
    labelled = members.where(F.col("crowd") > 2).withColumn("component", F.col("node"))
    labelled = scratch.store(relabel(labelled, "component", components))
    bucket_flags = labelled.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    labelled = scratch.store(
        labelled.join(scratch.store(bucket_flags.where("mixed")), "bucket", "left_semi")
    )
    labelled = scratch.store(
        _prune_unmatchable_members(labelled, candidates, similarity, scratch)
    )
    return _find_tile_edges(
        _tiles(labelled, block_shingles, scratch), candidates, similarity
    )


def _prune_unmatchable_members(
    placed: DataFrame, candidates: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Drop members whose upper bound on Jaccard similarity is below the threshold.

    A member with ``own`` unique shingles shares at most ``size - own`` with any other member, and
    their union also includes the other member's unique shingles.
    """
    texts = candidates.join(placed, "node", "left_semi").select("node", "data")
    shingle_sets = map_rows(
        texts,
        partial(_hash_shingles, similarity=similarity),
        "node long, set array<long>",
    )
    unique_counts = (
        shingle_sets.select("node", F.explode("set").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
        .where(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    with_counts = scratch.store(
        placed.join(unique_counts, "node", "left").fillna({"own": 0})
    )
    min_counts = scratch.store(
        with_counts.groupBy("bucket").agg(F.min("own").alias("least_own"))
    )
    max_intersection = F.col("size") - F.col("own")
    min_union = F.col("size") + F.col("least_own")
    return with_counts.join(min_counts, "bucket").where(
        100 * max_intersection >= similarity.percent * min_union
    )


def _tiles(placed: DataFrame, block_shingles: int, scratch: Scratch) -> DataFrame:
    """Partition the members of multi-component buckets into blocks and pair those into tiles."""
    minor_weight = F.col("total") - F.col("main.weight")
    buckets = scratch.store(
        placed.groupBy("bucket", "component")
        .agg(F.sum(F.greatest("size", F.lit(_MIN_WEIGHT))).alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("weight", "component")).alias("main"),
            F.sum("weight").alias("total"),
        )
        .where(minor_weight > 0)
    )
    n_minor_blocks = F.ceil(minor_weight / block_shingles)
    n_main_blocks = F.ceil(F.col("main.weight") / block_shingles)
    is_minor = F.col("component") != F.col("main.component")
    node_hash = F.xxhash64("node")
    block = F.when(is_minor, F.pmod(node_hash, n_minor_blocks)).otherwise(
        n_minor_blocks + F.pmod(node_hash, n_main_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_minor, n_minor_blocks + n_main_blocks).otherwise(n_minor_blocks) - 1,
    )
    return (
        placed.join(buckets, "bucket")
        .select(
            "bucket",
            "node",
            "component",
            block.alias("block"),
            F.explode(paired_blocks).alias("to"),
        )
        .withColumns({"low": F.least("block", "to"), "high": F.greatest("block", "to")})
    )


def _find_tile_edges(
    tiles: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find edges between components, joining texts only for members that pass the sketch filter."""
    with_sketches = tiles.join(candidates, "node").select(
        *_TILE_KEYS, "block", "node", "component", "size", "sketch", "buckets"
    )
    screen = partial(_screen_tiles, threshold=similarity.threshold)
    schema = """bucket long, low long, high long, slot int, node long, component long,
        partners binary"""
    screened = map_sorted_rows(
        with_sketches, _TILE_KEYS, ["block", "node"], screen, schema
    )
    with_texts = screened.join(candidates, "node").select(
        *_TILE_KEYS, "slot", "component", "partners", "data"
    )
    verify = partial(_verify_tiles, similarity=similarity)
    return map_sorted_rows(with_texts, _TILE_KEYS, ["slot"], verify, _EDGE_SCHEMA)


def _hash_shingles(texts: Rows, similarity: Similarity) -> Rows:
    return ((node, similarity.hashes(data).view(np.int64)) for node, data in texts)


def _screen_pairs(pairs: Rows, threshold: float) -> Rows:
    for batch in batched(pairs, 1024):
        _, _, left, left_sizes, right, right_sizes = zip(*batch, strict=True)
        sketch_args = (
            _sketches_to_matrix(left),
            np.array(left_sizes),
            _sketches_to_matrix(right),
            np.array(right_sizes),
        )
        yield from (
            batch[i][:2]
            for i in np.flatnonzero(may_reach_threshold(threshold, *sketch_args))
        )


def _verify_pairs(pairs: Rows, similarity: Similarity) -> Rows:
    for (right, right_data), rows in groupby(pairs, itemgetter(1, 3)):
        pivot_shingles = similarity.shingles(right_data)
        for left, _, left_data, _ in rows:
            if similarity.links(similarity.shingles(left_data), pivot_shingles):
                yield left, right


def _screen_tiles(members: Rows, threshold: float) -> Rows:
    """Yield the members of candidate pairs, each with a bitmap of tile slots to compare against."""
    for (bucket, low, high), rows in groupby(members, itemgetter(0, 1, 2)):
        *_, blocks, nodes, components, sizes, sketches, buckets = zip(
            *rows, strict=True
        )
        labels = np.array(components)
        sizes = np.array(sizes)
        buckets = np.array(buckets)
        registers = _sketches_to_matrix(sketches)
        low_block_size = blocks.count(low)
        # A pair that shares multiple bands is compared only in the first one.
        prior_bands = buckets[:, : np.argmax(buckets[0] == bucket)]
        is_candidate = np.zeros((len(nodes), len(nodes)), bool)
        for i in range(low_block_size):
            start = i + 1 if low == high else low_block_size
            should_compare = (labels[start:] != labels[i]) & (
                prior_bands[start:] != prior_bands[i]
            ).all(axis=1)
            if len(other_slots := start + np.flatnonzero(should_compare)):
                sketch_args = (
                    registers[i],
                    sizes[i],
                    registers[other_slots],
                    sizes[other_slots],
                )
                is_candidate[i, other_slots] = may_reach_threshold(
                    threshold, *sketch_args
                )
        for slot in np.flatnonzero(is_candidate.any(axis=0) | is_candidate.any(axis=1)):
            candidate_bitmap = np.packbits(is_candidate[slot]).tobytes()
            yield bucket, low, high, slot, nodes[slot], components[
                slot
            ], candidate_bitmap


def _verify_tiles(members: Rows, similarity: Similarity) -> Rows:
    for _, rows in groupby(members, itemgetter(0, 1, 2)):
        yield from _find_spanning_edges({row[3]: row[4:] for row in rows}, similarity)


def _find_spanning_edges(members: dict[int, tuple], similarity: Similarity) -> Rows:
    """Verify a tile's candidate pairs, skipping those already connected by its earlier edges."""
    get_shingles = cache(lambda slot: similarity.shingles(members[slot][2]))
    labels = np.zeros(max(members) + 1, np.int64)
    labels[list(members)] = [component for component, _, _ in members.values()]
    for slot, (_, candidate_bitmap, _) in members.items():
        for other_slot in np.flatnonzero(
            np.unpackbits(np.frombuffer(candidate_bitmap, np.uint8))
        ).tolist():
            label = labels[slot]
            other_label = labels[other_slot]
            if label != other_label and similarity.links(
                get_shingles(slot), get_shingles(other_slot)
            ):
                labels[labels == other_label] = label
                yield label, other_label


def _sketches_to_matrix(sketches: tuple[bytes, ...]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, REGISTERS)

"""Tests for near-duplicate clustering, checked against a brute-force pairwise comparison."""

import re
from itertools import combinations

import numpy as np
import pytest

from quartermark.llm import bucket_links
from quartermark.llm.components import connected_components
from quartermark.llm.hyperminhash import (
    LshBanding,
    estimate_jaccard,
    expected_collisions,
    sketch,
)
from quartermark.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from quartermark.llm.queries import near_duplicate_components
from quartermark.llm.scratch import Scratch
from quartermark.llm.shingles import Similarity
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_reference_query_on_documents,
    documents,
    apply_random_edits,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
)


def cluster_by_brute_force(texts, shingle_size, threshold_pct):
    shingle_sets = []
    for text in texts:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[i : i + shingle_size]) for i in starts})
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (i, len(shingle_sets[i]), label, i == label) for i, label in enumerate(labels)
    ]


def make_sketch_pairs(num_shared, num_exclusive, num_pairs=200):
    rng = np.random.default_rng(num_shared + num_exclusive)
    hashes = rng.integers(
        0, 2**64, (num_pairs, num_shared + 2 * num_exclusive), np.uint64
    )
    sides = hashes[:, : num_shared + num_exclusive], hashes[:, num_exclusive:]
    return [np.array([sketch(np.sort(row)) for row in side]) for side in sides]


@pytest.mark.parametrize(
    "shared, own", [(0, 3000), (2000, 1000), (34, 3), (17_000, 1500)]
)
def test_corrected_jaccard_estimate_is_unbiased(shared, own):
    left, right = make_sketch_pairs(shared, own)
    size = np.array(shared + own)
    estimates, _ = estimate_jaccard(left, size, right, size)
    assert estimates.mean() == pytest.approx(shared / (shared + 2 * own), abs=0.005)


def test_disjoint_sets_collide_at_expected_rate():
    left, right = make_sketch_pairs(0, 3000)
    expected = expected_collisions(np.array(3000), np.array(3000))
    assert (left == right).sum(axis=1).mean() == pytest.approx(expected, rel=0.15)
    assert expected > 2


@pytest.mark.parametrize("shared, own", [(8, 1), (80, 10), (4000, 500)])
def test_lsh_bands_match_sets_at_threshold_but_not_unrelated_sets(shared, own):
    banding = LshBanding(0.8)
    left, right = (
        np.array(list(map(banding.keys, side)))
        for side in make_sketch_pairs(shared, own)
    )
    assert (left == right).any(axis=1).all()
    assert not (left[1:] == right[:-1]).any()


def test_connected_components_of_long_chain_and_star_graphs(spark):
    edges = [(i, i + 1) for i in range(120)] + [(500, leaf) for leaf in range(400, 600)]
    with Scratch(spark, "test") as scratch:
        components = connected_components(
            table(spark, "left long, right long", edges), scratch
        )
        labels = dict(components.collect())
    assert len({labels[node] for node in range(121)}) == 1
    assert {labels[node] for node in range(400, 600)} == {labels[500]} != {labels[0]}


@pytest.mark.parametrize("block_shingles", [200_000, 1500])
def test_many_near_duplicates_around_threshold_match_brute_force(spark, block_shingles):
    original = generate_text(0, 120)
    texts = [apply_random_edits(original, seed, 1 + seed % 5) for seed in range(80)]
    texts += [
        apply_random_edits(text, 100 + seed, 2) for seed, text in enumerate(texts)
    ] + texts[:20]
    groups = near_duplicate_groups(
        documents(spark, texts), Similarity(3, 85), block_shingles
    )
    expected = cluster_by_brute_force(texts, 3, 85)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 100
    assert collect_sorted_rows(groups.drop("key")) == expected


def test_texts_sharing_only_boilerplate_are_pruned_before_tiling(spark, monkeypatch):
    bucket_sizes = []
    original_tiles = bucket_links._tiles

    def tiles_spy(bucketed_df, *args):
        bucket_sizes.extend(
            row["count"] for row in bucketed_df.groupBy("bucket").count().collect()
        )
        return original_tiles(bucketed_df, *args)

    monkeypatch.setattr(bucket_links, "_tiles", tiles_spy)
    texts = [
        f"{generate_text(0, 150)} {generate_text(seed, 50)}" for seed in range(1, 300)
    ]
    texts += [f"{texts[0]} again", f"{texts[1]} again"]
    groups = near_duplicate_groups(documents(spark, texts))
    assert collect_sorted_rows(groups.drop("key")) == cluster_by_brute_force(
        texts, 5, 80
    )
    assert max(bucket_sizes) <= 4


def test_handles_edge_case_texts_and_similarity_exactly_at_threshold(spark):
    words = generate_text(1, 24).split()
    long_text = generate_text(2, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "É",
        "é",
        long_text,
        apply_random_edits(long_text, 1, 300),
    ]
    texts += [" ".join(words), " ".join(words[:20]), " ".join(words[5:])]
    expected = cluster_by_brute_force(texts, 5, 80)
    assert [is_kept for *_, is_kept in expected[-3:]] == [True, False, True]
    assert (
        collect_sorted_rows(near_duplicate_groups(documents(spark, texts)).drop("key"))
        == expected
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    first, second, third, fourth = (generate_text(seed, 100) for seed in range(4))
    texts = [
        first,
        apply_random_edits(first, 1, 1),
        second,
        second,
        third,
        third,
        fourth,
        None,
    ]
    input_df = with_conflicting_columns(
        documents(spark, texts, [None, 5, 7, 7, None, None, 7, 9])
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected = [(5, texts[1]), (7, second), (None, third), (7, fourth), (9, None)]
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_reference_sql(spark, sample):
    expected = run_reference_query_on_documents(near_duplicate_components, sample)
    assert_same_rows(near_duplicate_components(spark, sample), expected)

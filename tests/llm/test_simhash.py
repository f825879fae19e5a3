"""Test SimHash groups and BK-trees against a brute-force pairwise comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from askmill.llm import bk_tree, queries
from askmill.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    create_documents,
    sort_rows,
    create_edge_case_documents,
    random_words,
    sample_rows,
)
from tests.support import data_dir, create_df, collect_sorted_tuples


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_connected_components(nodes, has_edge):
    """Map each node to the set of nodes in its connected component."""
    components = []
    for node in set(nodes):
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    return {node: component for component in components for node in component}


def within_hamming_distance(radius):
    return lambda left, right: ((left ^ right) % 2**64).bit_count() <= radius


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    components = find_connected_components(
        [value for _, value in fingerprints], within_hamming_distance(3)
    )

    def get_min_doc_id(value):
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in components[value] and doc_id is not None
            ),
            default=None,
        )

    return sort_rows(
        [(doc_id, value, get_min_doc_id(value)) for doc_id, value in fingerprints]
    )


def generate_near_duplicate_fingerprints(seed, n_values):
    """Generate chains and clusters of fingerprints by flipping one to five bits of an earlier value."""
    rng = random.Random(seed)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))]
    while len(values) < n_values:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return np.unique(np.array(values, np.uint64).view(np.int64))


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_search_returns_exactly_the_nodes_within_radius_in_the_same_tree(radius):
    values = generate_near_duplicate_fingerprints(radius, 500)
    forest = bk_tree.build_forest(values % 2, values)
    actual = [
        pair
        for level in bk_tree.search(forest, values % 3, values, radius)
        for pair in zip(*level)
    ]
    pairs = [
        (probe, node)
        for probe in values.tolist()
        for node in values.tolist()
        if probe % 3 == node % 2
    ]
    assert sorted(actual) == [
        pair for pair in pairs if within_hamming_distance(radius)(*pair)
    ]


def test_child_edges_are_keyed_by_hamming_distance():
    forest = bk_tree.build_forest(
        np.zeros(4, np.int64), np.array([0b000, 0b011, 0b101, 0b111])
    )
    assert forest.nodes.tolist() == [0b000, 0b011, 0b111, 0b101]
    assert [divmod(edge, 65) for edge in forest.edges.tolist()] == [
        (0, 2),
        (0, 3),
        (1, 2),
    ]


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(10**3, 4), (10**9, 10), (10**11, 20)]
)
def test_at_least_one_band_matches_when_three_bits_differ(n_fingerprints, n_masks):
    masks = bk_tree.band_masks(n_fingerprints, 3)
    rng = random.Random(0)
    differences = [
        sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(2000)
    ]
    assert len(masks) == n_masks
    assert all(
        any(not mask & difference for mask in masks) for difference in differences
    )


def test_splitting_oversized_shards_preserves_connected_components(spark, as_if_huge):
    values = generate_near_duplicate_fingerprints(1, 600).tolist()
    fingerprints = create_df(
        spark, "fingerprint bigint", [(value,) for value in values]
    )
    edges = set(
        collect_sorted_tuples(
            bk_tree.hamming_links(fingerprints, radius=3, shard_nodes=8)
        )
    )
    assert find_connected_components(
        values, lambda *pair: pair in edges or pair[::-1] in edges
    ) == find_connected_components(values, within_hamming_distance(3))


def test_near_duplicates_still_share_a_key_after_splitting_oversized_trees(spark):
    rng = random.Random(0)
    varying_bits = [63, *rng.sample(range(63), 15)]
    clustered_values = {
        sum(1 << bit for bit in varying_bits if rng.random() < 0.25)
        for _ in range(1500)
    }
    values = np.array(list(clustered_values), np.uint64).view(np.int64).tolist()
    fingerprints = create_df(
        spark, "fingerprint bigint", [(value,) for value in values]
    )
    entries = collect_sorted_tuples(
        bk_tree.tree_entries(fingerprints, radius=3, max_nodes=150),
        "fingerprint",
        "key",
    )

    keys = defaultdict(set)
    for value, key in entries:
        keys[value].add(key)
    assert (
        len(entries) > 4 * len(values)
        and max(Counter(key for _, key in entries).values()) <= 150
    )
    assert all(
        keys[left] & keys[right]
        for left, right in combinations(values, 2)
        if within_hamming_distance(3)(left, right)
    )


def test_sample_groups_match_reference(spark):
    expected = reference_groups(sample_rows("documents", "doc_id", "text"))
    actual = collect_sorted_tuples(queries.simhash_groups(spark, data_dir("sf0.01")))
    assert actual == [
        (doc_id, f"{value:016x}", component) for doc_id, value, component in expected
    ]


def test_groups_near_duplicates_transitively(spark):
    rng, rows = random.Random(0), []
    words = random_words(rng, 1000)
    for doc_id in rng.sample(range(100), 100):
        words[rng.randrange(1000)] = "edited"
        rows.append((doc_id, " ".join(words)))
    expected = reference_groups(rows)
    assert any(
        a[2] == b[2] and not within_hamming_distance(3)(a[1], b[1])
        for a in expected
        for b in expected
    )
    actual = collect_sorted_tuples(near_duplicate_groups(create_documents(spark, rows)))
    assert [
        (doc_id, value % 2**64, component) for doc_id, value, component in actual
    ] == expected


def test_groups_edge_case_rows_and_many_exact_duplicates(spark, as_if_huge):
    duplicates = [(100 + n, "the same few words again", None, None) for n in range(200)]
    actual = collect_sorted_tuples(
        near_duplicate_groups(create_edge_case_documents(spark, duplicates))
    )
    assert [
        (doc_id, value % 2**64, component) for doc_id, value, component in actual
    ] == reference_groups(EDGE_CASE_ROWS + duplicates)


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    docs = create_edge_case_documents(
        spark,
        [(None, "ONE", None, None), (1, "another text under a known id", None, None)],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and set(
        collect_sorted_tuples(deduplicated_df)
    ) < set(collect_sorted_tuples(docs))
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [None, -7, 1, 1, 2, 6, 2**40]


def test_texts_are_shuffled_only_once(spark, as_if_huge, capsys):
    drop_near_duplicates(
        queries.read_corpus_table(spark, data_dir("sf0.001"), "documents")
    ).explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*\b(row|text)#", capsys.readouterr().out))
        == 1
    )


def test_empty_table(spark):
    assert (
        collect_sorted_tuples(near_duplicate_groups(create_documents(spark, []))) == []
    )

"""Test SimHash fingerprints and the trie join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerspark.llm import queries, simhash
from ledgerspark.llm.trie_join import find_spanning_edges
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    tokenize_on_whitespace,
)


def reference_fingerprint(text):
    words = tokenize_on_whitespace(text)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    bit_counts = [np.count_nonzero(hashes & 1 << bit) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_pairs_within_distance(fingerprints, distance):
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(np.bitwise_count(values[:, None] ^ values) <= distance).tolist()


def find_connected_components(num_nodes, edges):
    parent = list(range(num_nodes))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return [find_root(node) for node in range(num_nodes)]


def assert_links_preserve_components(spark, fingerprints, distance, **options):
    signed_values = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(
        list(zip(signed_values, strict=True)), "fingerprint bigint"
    )
    edges = find_spanning_edges(df, distance, **options).collect()
    node_ids = {value: i for i, value in enumerate(signed_values)}
    actual = find_connected_components(
        len(fingerprints), [(node_ids[src], node_ids[dst]) for src, dst in edges]
    )
    assert actual == find_connected_components(
        len(fingerprints), find_pairs_within_distance(fingerprints, distance)
    )
    return edges


def generate_hash_chains(rng, bits, distance, num_chains):
    """Generate hash chains whose steps are at, or one bit above, the given Hamming distance."""
    hashes = {0, 2**64 - 1}
    base_hash = rng.getrandbits(64)
    for _ in range(num_chains):
        value = base_hash ^ sum(1 << bit for bit in bits if rng.random() < 0.5)
        for _ in range(8):
            value ^= sum(
                1 << bit for bit in rng.sample(bits, distance + (rng.random() < 0.3))
            )
            hashes.add(value)
    return sorted(hashes)


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_trie_join_components_match_brute_force(spark, distance):
    assert_links_preserve_components(
        spark,
        generate_hash_chains(random.Random(1), range(64), distance, 300),
        distance,
    )


def test_splitting_skewed_subtrees_preserves_components(spark, as_if_large):
    fingerprints = generate_hash_chains(random.Random(2), range(10, 50), 4, 150)
    assert_links_preserve_components(spark, fingerprints, 4, members_per_task=100)


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    bits = range(0, 60, 6)
    fingerprints = [
        sum(1 << bit for i, bit in enumerate(bits) if n >> i & 1) for n in range(1024)
    ]
    assert len(assert_links_preserve_components(spark, fingerprints, 4)) < 5 * len(
        fingerprints
    )


def test_near_duplicate_components_match_brute_force(spark, small_data, small_texts):
    doc_ids = sorted(small_texts)
    fingerprints = [reference_fingerprint(small_texts[doc_id]) for doc_id in doc_ids]
    roots = find_connected_components(
        len(doc_ids), find_pairs_within_distance(fingerprints, 4)
    )
    expected = [
        (doc_ids[i], f"{fingerprints[i]:016x}", doc_ids[root])
        for i, root in enumerate(roots)
    ]
    assert (
        sorted(queries.near_duplicate_components(spark, small_data).collect())
        == expected
    )
    assert len({*roots}) < len({*fingerprints})


def test_deduplicates_skewed_input(spark, as_if_large):
    docs_df = documents(
        spark, [generate_text(doc_id if doc_id % 3 else 0, 30) for doc_id in range(900)]
    )
    retained_ids = [
        row.doc_id for row in simhash.drop_near_duplicates(docs_df).collect()
    ]
    assert sorted(retained_ids) == [
        doc_id for doc_id in range(900) if doc_id % 3 or not doc_id
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    actual = [
        (doc_id, fingerprint % 2**64, canonical_id)
        for doc_id, fingerprint, canonical_id in rows
    ]
    canonical_ids = {1: 0, 2: 0, 9: 8, 10: 8}
    expected = [
        (n, reference_fingerprint(text), canonical_ids.get(n, n))
        for n, text, *_ in make_edge_case_rows()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert simhash.near_duplicates(no_docs).collect() == []


def test_keeps_one_row_per_duplicate_group(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    expected = {row for row in make_edge_case_rows() if row[0] not in (1, 2, 9, 10)}
    assert deduplicated_df.columns == odd_docs.columns
    assert sort_rows(row[:5] for row in deduplicated_df.collect()) == sort_rows(
        expected
    )

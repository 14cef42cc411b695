"""Tests for SimHash and its vantage-point trees against a brute-force pairwise comparison."""

import re

import numpy as np
import pytest
import xxhash

from moodtide.llm import queries
from moodtide.llm.simhash import SimHash
from moodtide.llm.vantage_trees import (
    find_close_pairs,
    iter_leaves,
    build_overlapping_shards,
    find_spanning_edges,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    generate_prose,
    query_sample,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def brute_force_close_pairs(values, radius):
    bits = np.array([value % 2**64 for value in values], np.uint64)
    left, right = np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= radius)
    return [(i, j) for i, j in zip(left.tolist(), right.tolist()) if i < j]


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


@pytest.fixture(scope="module")
def clustered():
    """Return fingerprints in many small clusters and one dense cluster that holds a third of the values.

    Some fingerprints share all of their upper 32 bits.
    """
    rng = np.random.default_rng(0)
    centres = rng.integers(2**64, size=500, dtype=np.uint64)
    values = np.concatenate(
        [
            np.repeat(centres, 4),
            np.repeat(centres[:1], 1000),
            np.repeat(centres[1:2], 600),
        ]
    )
    for _ in range(3):
        bit_positions = np.concatenate(
            [rng.integers(64, size=3000), rng.integers(32, size=600)]
        ).astype(np.uint64)
        values ^= (rng.random(len(values)) < 0.8).astype(np.uint64) << bit_positions
    return sorted(set(values.view(np.int64).tolist()))


@pytest.mark.parametrize("radius, shard_size", [(3, 700), (1, 10_000), (6, 10_000)])
def test_close_pairs_match_brute_force(spark, clustered, radius, shard_size):
    fingerprints_df = create_df(
        spark, [(value,) for value in clustered], "fingerprint BIGINT"
    )
    expected = [
        (clustered[i], clustered[j])
        for i, j in brute_force_close_pairs(clustered, radius)
    ]
    assert (
        collect_rows(find_close_pairs(fingerprints_df, radius, shard_size)) == expected
    )


def test_spanning_edges_preserve_components_with_fewer_edges(spark, clustered):
    edges = collect_rows(
        find_spanning_edges(
            create_df(spark, [(value,) for value in clustered], "fingerprint BIGINT"), 3
        )
    )
    pairs = [
        (clustered[i], clustered[j]) for i, j in brute_force_close_pairs(clustered, 3)
    ]
    assert reference_connected_components(
        clustered, edges
    ) == reference_connected_components(clustered, pairs)
    assert len(edges) < 2 * len(clustered) < len(pairs)


def test_dense_cluster_is_split_across_shards(spark):
    dense_cluster = {
        (1 << a) ^ (1 << b) ^ (1 << c)
        for a in range(0, 63, 2)
        for b in range(a)
        for c in range(0, b, 3)
    }
    shards = build_overlapping_shards(
        create_df(spark, [(value,) for value in dense_cluster], "fingerprint BIGINT"),
        3,
        5000,
    )
    assert (
        len(dense_cluster)
        > 5000
        >= max(size for _, size in collect_rows(shards.groupBy("node").count()))
    )


def test_triangle_inequality_prunes_nearly_all_pairs():
    values = np.random.default_rng(1).integers(2**64, size=100_000, dtype=np.uint64)
    assert (
        sum(len(leaf) ** 2 for leaf in iter_leaves(values, 2**32 - 1, 3))
        < 0.01 * len(values) ** 2
    )


def test_components_include_transitive_near_duplicates(spark, nothing_fits):
    words = generate_prose(600, 1).split()
    texts = [*EDGE_CASE_TEXTS, "A b", "a\tB ", generate_prose(80_000, 2)]
    for step in range(40):
        words[step * 15] = f"edit{step}"
        texts.append(" ".join(words))
    fingerprints = list(map(fingerprint, texts))
    component_ids = reference_connected_components(
        range(len(texts)), brute_force_close_pairs(fingerprints, 3)
    )
    assert any(
        (fingerprints[i] ^ fingerprints[component_ids[i]]).bit_count() > 3
        for i in component_ids
    )
    actual = collect_rows(
        SimHash().components(make_documents(spark, texts)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert [
        (i, value % 2**64, component_id) for i, value, component_id in actual
    ] == [(i, fingerprints[i], component_ids[i]) for i in component_ids]


def test_deduplicate_keeps_one_row_per_component(spark):
    a, b, c, d = (generate_prose(200, seed) for seed in range(4))
    docs = [
        (None, a),
        (5, a),
        (3, a.upper()),
        (3, a.upper()),
        (None, b),
        (None, b),
        (7, c),
        (7, d),
        (8, None),
        (9, ""),
    ]
    deduplicated_df = SimHash().deduplicate(
        with_conflicting_columns(create_df(spark, docs, DOCS_SCHEMA), "fingerprint")
    )
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        (3, a.upper()),
        *sorted([(7, c), (7, d)]),
        (8, None),
        (None, b),
    ]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_handles_empty_input(spark):
    assert SimHash().components(make_documents(spark, [])).collect() == []


def test_near_duplicates_on_sample_data(spark, sample):
    ids, texts = zip(
        *query_sample(sample, "SELECT doc_id, text FROM documents ORDER BY 1")
    )
    fingerprints = list(map(fingerprint, texts))
    component_ids = reference_connected_components(
        range(len(ids)), brute_force_close_pairs(fingerprints, 3)
    )
    actual = collect_rows(
        queries.near_duplicates(spark, sample), "doc_id", "fingerprint", "component_id"
    )
    assert actual == [
        (ids[i], f"{fingerprints[i]:016x}", ids[component_ids[i]])
        for i in component_ids
    ]

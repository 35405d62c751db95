import random

import numpy as np
import pytest
import xxhash

from shelfcast.llm.components import EDGES_SCHEMA, connected_components
from shelfcast.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
    build_grid_masks,
    build_similarity_edges,
    encode_segment_counts,
)
from shelfcast.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    MANY_PARTITIONS_CONF,
    documents,
    lower_ascii,
    no_documents,
    odd_documents,
    random_text,
    split_at_spaces,
)
from tests.support import configured, collect_sorted_tuples


def to_signed_int64(bits):
    return bits - 2**64 * (bits >> 63)


def reference_fingerprint(text):
    words = split_at_spaces(lower_ascii(text))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            2**bit
            for bit in range(64)
            if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
        )
    )


def reference_component_roots(nodes, has_edge):
    roots = {}
    for root in sorted(nodes):
        queue = [root] if roots.setdefault(root, root) == root else []
        for node in queue:
            neighbors = [
                candidate
                for candidate in nodes
                if candidate not in roots and has_edge(node, candidate)
            ]
            roots.update(dict.fromkeys(neighbors, root))
            queue += neighbors
    return roots


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_near_duplicates_match_reference_implementation(spark):
    texts = [
        random_text(seed % 40, 400) + f" End{seed}" * (seed % 7) for seed in range(200)
    ] + ["a B", "A b", "É", "é"]
    fingerprints = [reference_fingerprint(text) for text in texts]
    roots = reference_component_roots(
        range(len(texts)),
        lambda i, j: hamming_distance(fingerprints[i], fingerprints[j]) <= 4,
    )
    assert len(set(roots.values())) < len(set(fingerprints)) - 50
    actual = collect_sorted_tuples(
        find_near_duplicates(documents(spark, texts)),
        "doc_id",
        "fingerprint",
        "component_id",
        "kept",
    )
    assert actual == [
        (n, fingerprints[n], roots[n], roots[n] == n) for n in range(len(texts))
    ]


@pytest.mark.parametrize(
    ("max_distance", "segment_bits", "block_points"),
    [(4, 2, 16), (3, 8, 50), (0, 4, 8)],
)
def test_range_join_preserves_connectivity_when_cells_are_split(
    spark, max_distance, segment_bits, block_points
):
    rng = random.Random(2)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < 700:
        flip_mask = sum(
            2**bit for bit in rng.sample(range(64), rng.choice([3, 4, 4, 5, 32]))
        )
        fingerprints.append(
            rng.choice([0, rng.choice(fingerprints), rng.choice(fingerprints)])
            ^ flip_mask
        )
    nodes = {to_signed_int64(bits) for bits in fingerprints}
    settings = SimHashSettings(
        max_distance=max_distance, segment_bits=segment_bits, block_points=block_points
    )
    with configured(spark, MANY_PARTITIONS_CONF):
        edges = build_similarity_edges(
            create_small_df(spark, zip(nodes), "node bigint"), settings
        )
        actual = dict(connected_components(edges).collect())
    expected = reference_component_roots(
        nodes, lambda left, right: hamming_distance(left, right) <= max_distance
    )
    assert {node: actual.get(node, node) for node in nodes} == expected


def test_encoded_hamming_distance_equals_manhattan_distance_of_segment_counts(spark):
    rng = random.Random(3)
    fingerprints = create_small_df(
        spark,
        [(to_signed_int64(rng.getrandbits(64)),) for _ in range(40)],
        "node bigint",
    )
    rows = fingerprints.select("node", encode_segment_counts("node", 4)).collect()
    for (left, left_point), (right, right_point) in zip(rows, rows[1:]):
        manhattan = sum(
            abs((left >> shift & 15).bit_count() - (right >> shift & 15).bit_count())
            for shift in range(0, 64, 4)
        )
        assert (
            hamming_distance(left_point, right_point)
            == manhattan
            <= hamming_distance(left, right)
        )


@pytest.mark.parametrize("n_points", [10, 10**6, 10**10])
def test_any_four_bits_are_excluded_by_at_least_one_grid_mask(n_points):
    rng = random.Random(4)
    masks = build_grid_masks(n_points, SimHashSettings())
    for _ in range(500):
        flip_mask = sum(2**bit for bit in rng.sample(range(64), 4))
        assert any(mask & flip_mask == 0 for mask in masks)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(5).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (2000, node) for node in range(1000, 1200)
    ]
    with configured(spark, MANY_PARTITIONS_CONF):
        actual = dict(
            connected_components(create_small_df(spark, edges, EDGES_SCHEMA)).collect()
        )
    assert actual == {
        **dict.fromkeys(path, 0),
        **dict.fromkeys([*range(1000, 1200), 2000], 1000),
    }


def test_edge_case_rows(spark):
    docs = odd_documents(spark)
    actual = find_near_duplicates(docs).collect()
    assert {(row.doc_id, row.fingerprint) for row in actual} == {
        (n, reference_fingerprint(text)) for n, text, _ in EDGE_CASE_ROWS
    }
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert {(row.doc_id, row.component_id) for row in actual if not row.kept} == {
        (2, 1),
        (3, 1),
        (5, 4),
        (None, 6),
    }
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id") == [
        (n,) for n in (None, -(2**63), 1, 4, 6, 6, 9, 2**63 - 1)
    ]


def test_empty_table(spark):
    assert find_near_duplicates(no_documents(spark)).collect() == []

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from reelframe.llm import queries
from reelframe.llm.covering import (
    find_hamming_edges,
    enumerate_bit_flips,
    assign_anchors,
)
from reelframe.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from reelframe.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    preserves_clashing_columns,
    read_stored_rows,
    with_clashing_columns,
    split_words,
)


def reference_simhash(text):
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_pairs(fingerprints: dict, max_distance):
    ids = list(fingerprints)
    bits = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    within_distance = np.triu(np.bitwise_count(bits[:, None] ^ bits) <= max_distance, 1)
    return [(ids[a], ids[b]) for a, b in np.argwhere(within_distance)]


def create_fingerprints_df(spark, values):
    return create_small_dataframe(
        spark, [(value,) for value in values], "fingerprint bigint"
    )


def flip_random_bits(rng, value, count, bit_positions=range(64)):
    mask = sum(1 << bit for bit in rng.sample(bit_positions, count))
    return ((value ^ mask) + 2**63) % 2**64 - 2**63


def test_query_matches_brute_force(spark, supplied):
    fingerprints = {
        doc["doc_id"]: reference_simhash(doc["text"])
        for doc in read_stored_rows(supplied)
    }
    group_ids = reference_connected_components(
        fingerprints, brute_force_pairs(fingerprints, 4)
    )
    assert (
        len(set(group_ids.values()))
        < len(set(fingerprints.values()))
        < len(fingerprints)
    )
    actual = queries.simhash_groups(spark, supplied.folder).collect()
    assert sorted(actual) == sorted(
        (id_, f"{fingerprints[id_]:016x}", group_ids[id_]) for id_ in fingerprints
    )


def test_bit_flips_cover_every_syndrome_exactly_once():
    assert sorted(syndrome for syndrome, _ in enumerate_bit_flips(1)) == list(range(32))


def test_replication_is_bounded(spark):
    rng = random.Random(1)
    values = [flip_random_bits(rng, 0, 32) for _ in range(200)]
    role_counts = Counter(
        row.resident
        for row in assign_anchors(create_fingerprints_df(spark, values), 4).collect()
    )
    assert role_counts[True] == 2 * len(values)
    assert role_counts[False] < 110 * len(values)


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 5])
def test_edges_include_only_pairs_within_max_distance(spark, distance):
    rng = random.Random(distance)
    centres = [flip_random_bits(rng, 0, 32) for _ in range(400)]
    values = {
        *centres,
        *(flip_random_bits(rng, c, distance + i % 2) for i, c in enumerate(centres)),
    }
    expected = {
        tuple(sorted(edge))
        for edge in brute_force_pairs({v: v for v in values}, distance)
    }
    assert (
        set(
            find_hamming_edges(
                create_fingerprints_df(spark, values), distance
            ).collect()
        )
        == expected
    )


def test_tiling_a_skewed_anchor_preserves_connected_components(spark):
    rng = random.Random(2)
    values = {
        flip_random_bits(rng, 12345, rng.randint(3, 9), range(32, 64))
        for _ in range(300)
    }
    edges = find_hamming_edges(
        create_fingerprints_df(spark, values), 4, tile_side=40
    ).collect()
    expected = reference_connected_components(
        values, brute_force_pairs({v: v for v in values}, 4)
    )
    assert 1 < len(set(expected.values())) < len(values)
    assert reference_connected_components(values, edges) == expected


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    rng = random.Random(3)
    values = {flip_random_bits(rng, 99, 2) for _ in range(1500)}
    edges = find_hamming_edges(create_fingerprints_df(spark, values), 4).collect()
    assert len(set(reference_connected_components(values, edges).values())) == 1
    assert len(edges) < 20 * len(values)


def test_rejects_max_distance_above_limit(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_hamming_edges(create_fingerprints_df(spark, [1]), 8)


def test_groups_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, LONG_TEXT + " tail"),
        (9, "Été ONE"),
        (10, "Été\x0bone"),
        (11, "été one"),
    ]
    actual = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    group_ids = [1, 1, 1, None, 5, 5, 6, 6, 7, 1, 7, 9, 9, 11]
    assert Counter(
        (id_, fingerprint % 2**64, group_id) for id_, fingerprint, group_id in actual
    ) == Counter(
        (row[0], reference_simhash(row[1]), group_id)
        for row, group_id in zip(rows, group_ids, strict=True)
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs_df = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, (8, LONG_TEXT + " tail")])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:4] for row in rows) == Counter(
        EDGE_CASE_ROWS[i] for i in (0, 3, 4, 6, 7, 8)
    )
    assert preserves_clashing_columns(rows)


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()

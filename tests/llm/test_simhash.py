from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from sievehouse.frames import create_local_df
from sievehouse.llm import queries, simhash
from sievehouse.llm.golay import compute_fuzzy_keys, find_nearby_codewords
from tests.llm.corpora import (
    ascii_lower,
    frame,
    make_documents,
    make_edge_case_rows,
    generate_text,
    records,
    read_sample_table,
    words_of,
)
from tests.support import data_dir, rows_of

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = words_of(ascii_lower(text))
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return set(components.values())


def find_close_pairs(fingerprints, max_distance: int):
    return (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    )


def reference_group_ids(rows: list[dict]) -> list[tuple]:
    """Return each row's ID, fingerprint and minimum ID in its group, using brute-force pairwise comparison."""
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    min_ids = {}
    for group in reference_components(
        fingerprints, find_close_pairs(set(fingerprints), 2)
    ):
        ids = [
            row["doc_id"]
            for row, value in zip(rows, fingerprints)
            if value in group and row["doc_id"] is not None
        ]
        min_ids |= dict.fromkeys(group, min(ids, default=None))
    return [
        (row["doc_id"], value, min_ids[value]) for row, value in zip(rows, fingerprints)
    ]


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_segment_has_one_or_six_nearby_codewords():
    codewords = find_nearby_codewords(np.arange(0, 1 << 23, 41))
    assert set((codewords >= 0).sum(axis=1)) == {1, 6}
    assert set(codewords[:, 0]) == set(range(4096))


def test_fingerprints_within_two_bits_share_a_fuzzy_key():
    error_masks = [
        to_signed_int64(1 << a | 1 << b) for a in range(64) for b in range(a + 1)
    ]
    rng = random.Random(0)
    for value in [0, -1, *(to_signed_int64(rng.getrandbits(64)) for _ in range(25))]:
        original_keys, *neighbor_keys = compute_fuzzy_keys(
            np.array([0, *error_masks]) ^ value
        ).to_numpy(zero_copy_only=False)
        assert all(set(original_keys) & set(keys) for keys in neighbor_keys)


@pytest.mark.parametrize("distance", [1, 2])
def test_edges_match_brute_force_components_with_dense_cluster(spark, distance):
    rng = random.Random(1)

    def flip_random_bits(center: int, num_flips: int, num_positions: int) -> int:
        return to_signed_int64(
            center
            ^ sum(
                1 << bit
                for bit in rng.sample(range(0, 64, 64 // num_positions), num_flips)
            )
        )

    dense_center = rng.getrandbits(64)
    fingerprints = {
        flip_random_bits(dense_center, rng.randint(3, 5), 32) for _ in range(900)
    }
    for center in (rng.getrandbits(64) for _ in range(100)):
        fingerprints |= {
            flip_random_bits(center, num_flips, 64) for num_flips in (0, 1, 2, 3)
        }
    fingerprints_df = create_local_df(
        spark, ({"fingerprint": value} for value in fingerprints), "fingerprint bigint"
    )
    edges = rows_of(simhash.find_fingerprint_edges(fingerprints_df, distance))
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_connected_components_merge_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LINKS_PER_TASK", 10)
    words = generate_text(0, 400).split()
    rows = make_documents(" ".join(words[shift : shift + 300]) for shift in range(40))
    actual = rows_of(
        simhash.find_near_duplicate_groups(frame(spark, rows)), "doc_id", "component_id"
    )
    assert actual == [
        (doc_id, min_id) for doc_id, _, min_id in reference_group_ids(rows)
    ]
    assert len({min_id for _, min_id in actual}) < 20


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = make_edge_case_rows(long_words=70_000) + make_documents(
        ["two\twords", generate_text(5, 40)], first=9500
    )
    docs = frame(spark, rows)
    expected = reference_group_ids(rows)
    actual = [
        (i, value & UINT64_MASK, min_id)
        for i, value, min_id in rows_of(simhash.find_near_duplicate_groups(docs))
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows_of(deduplicated_df, "doc_id") == [
        9000,
        9003,
        9004,
        9005,
        9006,
        9007,
        9100,
        9100,
        9101,
        9501,
    ]


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    assert records(simhash.drop_near_duplicates(frame(spark, []))) == []
    with pytest.raises(ValueError):
        simhash.find_fingerprint_edges(spark.range(1).toDF("fingerprint"), 3)


def test_query_matches_brute_force_reference(spark):
    expected = [
        (i, f"{value:016x}", min_id)
        for i, value, min_id in reference_group_ids(
            read_sample_table("documents", "sf0.001")
        )
    ]
    assert rows_of(queries.simhash_groups(spark, data_dir("sf0.001"))) == sorted(
        expected
    )
    assert any(doc_id != min_id for doc_id, _, min_id in expected)

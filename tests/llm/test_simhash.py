"""Tests that SimHash grouping by Hamming ball hashing matches an all-pairs comparison."""

from itertools import combinations
from random import Random

import pytest
import xxhash

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import (
    ascii_lower,
    documents,
    make_edge_case_documents,
    generate_text,
    with_extra_columns,
    words_of,
)
from tidemark.llm import simhash


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def compute_reference_fingerprint(text: str | None) -> int:
    words = words_of(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_simhash_dedup(rows) -> list[tuple]:
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    groups = find_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints), 2)
    )
    ids_by_group = {}
    for (doc_id, _), fp in zip(rows, fingerprints):
        ids_by_group.setdefault(groups[fp], set()).update({doc_id} - {None})
    min_ids = {
        fp: min(ids_by_group[group], default=None) for fp, group in groups.items()
    }
    return [(doc_id, fp, min_ids[fp]) for (doc_id, _), fp in zip(rows, fingerprints)]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_connected_components_match_all_pairs_comparison(spark, distance):
    rng, fingerprints = Random(distance), set()
    for fp in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(25):
            fp ^= sum(
                1 << bit for bit in rng.sample([*range(9), 63], rng.randint(1, 4))
            )
            fingerprints.add(to_signed_int64(fp))
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = collect_rows(simhash.link_similar_fingerprints(fingerprints_df, distance))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_groups_match_brute_force_with_incremental_edits_and_edge_cases(spark):
    rng, rows = Random(1), make_edge_case_documents()
    words = generate_text(rng, 500).split()
    for i in range(60):
        words[rng.randrange(len(words))] = "changed"
        rows.append((500 - i, " ".join(words)))
    rows += [(5_000 + i, "A hot\ttext here") for i in range(200)]
    expected = [
        (doc_id, to_signed_int64(fp), min_id)
        for doc_id, fp, min_id in brute_force_simhash_dedup(rows)
    ]
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 10
    assert_same_rows(
        simhash.find_near_duplicate_groups(documents(spark, rows)), expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (4, "a b c d"),
        (2, "A  B c d"),
        (2, "A  B c d"),
        (None, "a b c d"),
        (7, None),
        (8, ""),
    ]
    deduped_df = simhash.drop_near_duplicates(
        documents(spark, [*rows, (None, "e f g")])
    )
    assert_same_rows(
        deduped_df, with_extra_columns([(2, "A  B c d"), (7, None), (None, "e f g")])
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(simhash.find_near_duplicate_groups(documents(spark, []))) == []

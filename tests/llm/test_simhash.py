"""SimHash fingerprints and near-duplicate groups match a brute-force, all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyworks.llm.dedup import grid, simhash
from tests.llm.corpus import documents, id_order, make_edge_case_rows, prose
from tests.support import to_multiset, make_df, to_tuples


def reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_groups(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    return reference_components(fingerprints, edges)


def make_clustered_fingerprints():
    """Generate clusters and chains of similar fingerprints, plus many that share an embedding."""
    rng = random.Random(5)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(500):
        flips = rng.sample(range(64), rng.randint(1, 6))
        fingerprints.append(rng.choice(fingerprints) ^ sum(1 << bit for bit in flips))
    for _ in range(100):
        swaps = rng.sample(range(8), rng.randint(0, 8))
        fingerprints.append(
            0x5555555555555555 ^ sum(3 << 2 * segment for segment in swaps)
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_range_join_finds_exactly_the_pairs_within_manhattan_radius(
    radius, monkeypatch
):
    monkeypatch.setattr(grid, "_PAIRS_AT_ONCE", 500)
    fingerprints = np.array(make_clustered_fingerprints(), np.uint64)
    points = np.sort(fingerprints - (fingerprints >> 1 & 0x5555555555555555))
    counts = np.array(
        [[point >> shift & 3 for shift in range(0, 64, 2)] for point in points.tolist()]
    )
    expected = np.argwhere(
        np.triu(np.abs(counts[:, None] - counts).sum(axis=2) <= radius, 1)
    )
    actual = np.hstack(
        list(grid.find_pairs_within_radius(points, np.array([len(points)]), radius))
    )
    assert sorted(actual.T.tolist()) == expected.tolist()


@pytest.mark.parametrize(
    ("distance", "cell_points"), [(3, 50_000), (3, 4), (5, 30), (0, 30)]
)
def test_connected_components_match_brute_force(spark, distance, cell_points):
    fingerprints = make_clustered_fingerprints()
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = make_df(spark, "fingerprint bigint", zip(signed))
    edges = to_tuples(
        grid.find_near_duplicate_links(
            fingerprints_df, distance, cell_points=cell_points
        )
    )
    unsigned_edges = [(a % 2**64, b % 2**64) for a, b in edges]
    assert reference_components(fingerprints, unsigned_edges) == reference_groups(
        fingerprints, distance
    )


@pytest.fixture(scope="module")
def rows():
    words = prose(200, 1500).split()
    edited = [
        " ".join([*words[: 9 * i], "edit", *words[9 * i + i :]]) for i in range(40)
    ]
    texts = [*edited, *[prose(3).upper()] * 50, "one", "ONE", "one two", "É", "é"]
    return make_edge_case_rows() + [
        (500 + i, text, "a") for i, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, _ in rows]
    groups = reference_groups([value for _, value in fingerprints], 3)
    assert max(map(len, groups.values())) > 5

    def get_min_doc_id(group):
        return min(
            (doc_id for doc_id, value in fingerprints if value in group), key=id_order
        )

    return [
        (doc_id, f"{value:016x}", get_min_doc_id(groups[value]), groups[value])
        for doc_id, value in fingerprints
    ]


def test_groups_match_reference_on_edge_case_rows(spark, rows, expected):
    result = simhash.group_near_duplicates(documents(spark, rows)).drop(
        "kept", "text_hash"
    )
    assert to_multiset(result) == to_multiset(row[:3] for row in expected)


def test_deduplication_keeps_one_row_per_group(spark, rows, expected):
    docs = documents(spark, rows)
    deduplicated = to_tuples(simhash.remove_near_duplicates(docs))
    assert set(deduplicated) <= set(to_tuples(docs))
    assert to_multiset(row[:1] for row in deduplicated) == to_multiset(
        row[:1] for row in {row[2:] for row in expected}
    )

import random

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    ascii_lower,
    create_documents_df,
    drop_null_ids,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    collect_sorted_rows,
    split_words,
)
from tillwise.llm import simhash
from tillwise.llm.bit_slices import find_pairs_within_radius
from tillwise.llm.components import connected_components


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, radius):
    component_ids = {}
    for root in sorted(fingerprints):
        frontier = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        for node in frontier:
            neighbours = [
                i
                for i, fp in fingerprints.items()
                if (fp ^ fingerprints[node]).bit_count() <= radius
            ]
            frontier += [i for i in neighbours if i not in component_ids]
            component_ids.update(dict.fromkeys(neighbours, root))
    return component_ids


def generate_fingerprints(count, seed):
    """Generate skewed fingerprints: about a third cluster around one value and most others form chains."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    while len(fingerprints) < count:
        parent = fingerprints[0] if rng.random() < 1 / 3 else rng.choice(fingerprints)
        fingerprints.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        )
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 9, 33])
def test_bit_sliced_comparison_matches_hamming_distance(radius):
    fingerprints = generate_fingerprints(300, radius)
    bounds = np.random.default_rng(0).integers(0, 301, (2, 300))
    values = np.array(fingerprints, np.uint64)
    actual = [
        pair
        for batch in find_pairs_within_radius(values, values, *bounds, radius)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == [
        (i, j)
        for i, (start, end) in enumerate(bounds.T)
        for j in range(start, end)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def test_grouping_matches_brute_force_with_tiled_hot_keys_and_longer_keys(spark):
    fingerprints = dict(
        zip(random.Random(0).sample(range(5000), 500), generate_fingerprints(500, 1))
    )
    signed_rows = [(i, fp - (fp >> 63 << 64)) for i, fp in fingerprints.items()]
    fingerprints_df = spark.createDataFrame(
        signed_rows, "doc_id long, fingerprint long"
    )
    assert len(simhash.build_key_masks(400 / 0.01, 4)) == 15
    grouped_df = simhash.group_fingerprints(
        fingerprints_df, tile_rows=40, rows_per_key=0.01
    )
    assert dict(
        collect_sorted_rows(grouped_df, "doc_id", "component_id")
    ) == brute_force_components(fingerprints, 4)


def test_deduplication_matches_brute_force_and_keeps_one_document_per_component(spark):
    rows = [
        (i, f"{generate_prose(i % 5, 900)} Ending {i}") for i in range(30)
    ] + make_edge_case_rows()
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in drop_null_ids(rows)}
    expected = brute_force_components(fingerprints, 4)
    result = simhash.find_near_duplicates(create_documents_df(spark, rows)).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result]
    assert sort_rows(actual) == sort_rows(
        (i, fingerprints[i], expected[i]) for i, _ in drop_null_ids(rows)
    )
    assert {expected[i] for i in range(30)} == set(range(5))
    deduplicated_df = simhash.drop_near_duplicates(create_documents_df(spark, rows))
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        zip(set(expected.values()))
    )


def test_long_chain_forms_one_connected_component(spark):
    edges_df = spark.range(40).selectExpr("id AS a", "id + 1 AS b")
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        range(1, 41), 0
    )


def test_empty_table(spark):
    assert simhash.find_near_duplicates(create_documents_df(spark, [])).collect() == []

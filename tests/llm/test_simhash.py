from itertools import combinations
from random import Random

import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_sorted_tuples,
    prose,
    with_conflicting_columns,
    split_words,
)
from txrisk.llm.simhash import (
    add_fingerprints,
    drop_near_duplicates,
    cluster_near_duplicates,
    build_spanning_edges,
)
from txrisk.sources.tables import create_local_table


def reference_fingerprint(text):
    words = [
        "".join(c.lower() if c.isascii() else c for c in word)
        for word in split_words(text)
    ]
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_near_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


@pytest.fixture(scope="module")
def corpus():
    near_duplicates = [
        (100 + i, f"{prose(i % 3, 1500)} {prose(50 + i, i)}") for i in range(24)
    ]
    unrelated = [(200 + i, prose(200 + i, 40)) for i in range(20)]
    return (
        EDGE_CASE_ROWS + near_duplicates + unrelated + [(300, "SAME  row\ntwice OVER")]
    )


def expected_clusters(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = reference_components(
        fingerprints, brute_force_near_pairs(fingerprints, 2)
    )
    min_ids = {
        c: min(
            (i for i, fp in doc_fingerprints if fp in c and i is not None), default=None
        )
        for c in components.values()
    }
    return [
        (doc_id, fp, min_ids[components[fp]]) for doc_id, fp in doc_fingerprints
    ], min_ids


def test_clusters_match_brute_force(spark, corpus):
    expected, clusters = expected_clusters(corpus)
    assert max(map(len, clusters)) > 2
    docs = with_conflicting_columns(
        create_documents_df(spark, corpus), "fingerprint", "component_id"
    )
    assert to_sorted_tuples(cluster_near_duplicates(docs)) == to_sorted_tuples(expected)


def test_keeps_one_row_per_cluster_with_all_columns(spark, corpus):
    docs = with_conflicting_columns(create_documents_df(spark, corpus), "fingerprint")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_sorted_tuples(deduped_df.select("doc_id")) == to_sorted_tuples(
        [(min_id,) for min_id in expected_clusters(corpus)[1].values()]
    )


def test_fingerprint_does_not_truncate_long_text(spark):
    text = "a b c " * 23_000 + "x y z " * 24_000
    assert add_fingerprints(
        create_documents_df(spark, [(1, text)])
    ).first().fingerprint == reference_fingerprint(text)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    row = (
        add_fingerprints(create_documents_df(spark, [(1, "A  é")]))
        .select("fingerprint", xxhash64(lit("a é")))
        .first()
    )
    assert row[0] == row[1]


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_small_tile_and_lane_sizes_preserve_connected_components(spark, radius):
    rng = Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(600):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    fingerprints = sorted(set(map(signed, fingerprints)))
    fingerprints_df = create_local_table(
        spark, [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = build_spanning_edges(
        fingerprints_df, radius, tile_rows=4, lane_rows=50
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_near_pairs(fingerprints, radius)
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    fingerprints = [signed(1 << a | 1 << b) for a, b in combinations(range(64), 2)]
    edges = build_spanning_edges(
        create_local_table(spark, [(fp,) for fp in fingerprints], "fingerprint long"), 2
    ).collect()
    assert len(set(reference_components(fingerprints, edges).values())) == 1
    assert len(edges) / 2 < len(fingerprints) * 124 / 2 / 4


def test_empty_table(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []

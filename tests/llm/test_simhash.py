"""Tests for SimHash fingerprints and pigeonhole search against an all-pairs comparison."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tablewash.llm import pigeonhole
from tablewash.llm.components import to_star_links
from tablewash.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from tests.llm.support import (
    documents,
    min_reachable_ids,
    edge_case_rows,
    generate_text,
    as_multiset,
    with_conflicting_columns,
    split_words,
)
from tests.support import session_setting


def compute_reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def within_hamming_distance(fingerprints, max_distance):
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


@pytest.fixture(scope="module")
def corpus():
    original = generate_text("original", 700)
    rows = [
        *edge_case_rows(),
        *((200 + i, f"{original} {generate_text(i, i)}") for i in range(25)),
    ]
    fingerprints = np.array(
        [compute_reference_fingerprint(row[1]) for row in rows], np.uint64
    )
    return (
        rows,
        fingerprints,
        min_reachable_ids(
            [row[0] for row in rows], within_hamming_distance(fingerprints, 2)
        ),
    )


def test_clusters_match_all_pairs_comparison(spark, corpus):
    rows, fingerprints, components = corpus
    expected = [
        (row[0], f"{fp:016x}", c)
        for row, fp, c in zip(rows, fingerprints.tolist(), components)
    ]
    clusters_df = cluster_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert as_multiset(clusters_df.collect()) == as_multiset(expected)
    assert (
        len({fp for fp, component in zip(fingerprints, components) if component == 200})
        > 2
    )


def test_deduplication_keeps_one_row_per_cluster(spark, corpus, no_broadcast):
    rows, fingerprints, components = corpus
    clusters = dict(
        zip(
            min_reachable_ids(
                range(len(rows)), within_hamming_distance(fingerprints, 2)
            ),
            components,
        )
    )
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs).collect()
    assert as_multiset([row.doc_id] for row in deduplicated) == as_multiset(
        [key] for key in clusters.values()
    )
    assert set(deduplicated) <= set(docs.collect())


@pytest.mark.parametrize(
    "distance, bucket_limit", [(0, 512), (2, 10**6), (2, 6), (3, 200)]
)
def test_linking_preserves_connectivity_in_dense_clusters(
    spark, distance, bucket_limit
):
    rng = np.random.default_rng(distance)
    centers = rng.integers(0, 2**64, 60, dtype=np.uint64)
    bit_flips = np.uint64(1) << rng.integers(0, 64, (900, 3)).astype(np.uint64)
    bit_flips[rng.random(bit_flips.shape) < 0.3] = 0
    sampled_centers = centers[
        np.where(rng.random(900) < 0.7, 0, rng.integers(0, 60, 900))
    ]
    fingerprints = np.unique(sampled_centers ^ np.bitwise_xor.reduce(bit_flips, axis=1))
    signed = fingerprints.view(np.int64).tolist()

    df = spark.createDataFrame(pa.table({"fingerprint": signed}))
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "300"):
        links = pigeonhole.link_fingerprints(df, distance, bucket_limit).toArrow()
    star_links = to_star_links(links["node"].to_numpy(), links["root"].to_numpy())
    roots = dict(zip(star_links["node"].tolist(), star_links["root"].tolist()))
    assert [roots.get(fp, fp) for fp in signed] == min_reachable_ids(
        signed, within_hamming_distance(fingerprints, distance)
    )


def test_threshold_allocation_minimizes_cost_with_full_recall():
    costs = np.random.default_rng(0).random((3, 4, 50)).cumsum(axis=1) ** 3
    thresholds, totals = pigeonhole.allocate_thresholds(list(costs))
    valid_allocations = [
        t for t in itertools.product(range(-1, 4), repeat=3) if sum(t) == 3 - 3 + 1
    ]

    def compute_cost(allocation, i):
        return sum(
            costs[partition, t, i] for partition, t in enumerate(allocation) if t >= 0
        )

    for i, selected in enumerate(map(tuple, thresholds.T)):
        assert selected in valid_allocations
        assert (
            totals[i]
            == pytest.approx(compute_cost(selected, i))
            == min(compute_cost(t, i) for t in valid_allocations)
        )


def test_correlated_bits_are_grouped_into_one_unselective_partition(spark):
    rng = np.random.default_rng(0)
    correlated_bits = range(0, 63, 3)
    mask = sum(1 << bit for bit in correlated_bits)
    fingerprints = rng.integers(
        -(2**63), 2**63, 4000
    ) & ~mask | mask * rng.integers(0, 2, 4000)
    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    n_fingerprints, partitions = pigeonhole.fit_partitions(df, max_distance=2)
    assert n_fingerprints == 4000 and sorted(partitions[0].bits) == list(
        correlated_bits
    )
    candidate_shares = [
        partition.candidate_shares(fingerprints)[0] for partition in partitions
    ]
    assert candidate_shares[0].min() > 0.2 and candidate_shares[1].max() < 0.001


def test_partition_count_decreases_as_fingerprint_count_grows():
    assert [
        pigeonhole._choose_partition_count(n, max_distance=2) for n in (10**6, 10**10)
    ] == [3, 2]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []

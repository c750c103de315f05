"""Tests for quantized near-duplicate search against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from tablewash.llm.embedding_dedup import group_near_vectors, measure_recall
from tablewash.llm.quantization import fit_index, l2_normalize
from tests.llm.support import min_reachable_ids, as_multiset, with_conflicting_columns
from tests.support import INF, NAN, create_dataframe


def embeddings(spark, rows, value_type=pa.float32()):
    ids, vectors = zip(*rows) if rows else ([], [])
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(value_type))]
    return spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))


def rotate_unit_vectors(rng, unit_vectors, cosines):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return (
        unit_vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]
    )


def get_actual_and_expected_links(spark, vectors, **options):
    vectors = vectors.astype(np.float32)
    unit_vectors = l2_normalize(vectors.astype(np.float64))
    expected_links = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    actual = group_near_vectors(embeddings(spark, list(enumerate(vectors))), **options)
    return actual.orderBy("vec_id").toPandas(), expected_links


def test_high_recall_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(0)
    unit_vectors = l2_normalize(rng.normal(size=(2000, 64)))
    neighbors = (
        rotate_unit_vectors(
            rng, unit_vectors, rng.uniform(0.945, 0.955, len(unit_vectors))
        )
        * 7
    )
    actual, expected_links = get_actual_and_expected_links(
        spark, np.vstack([unit_vectors, neighbors]), sample_size=1000
    )
    assert (actual.n_links <= expected_links.sum(axis=1)).all()
    assert actual.n_links.sum() / expected_links.sum() >= 0.98


def measure_index_recall_and_scan_rate(n_vectors, dimension, **options):
    """Return an index sized for ``n_vectors``, its recall at the threshold and the fraction scanned."""
    rng = np.random.default_rng(4)
    sample, queries = np.split(l2_normalize(rng.normal(size=(4000, dimension))), 2)
    index = fit_index(sample, n_vectors, min_cosine=0.95, recall=0.995, **options)
    query_probes, neighbor_probes = (
        index.probe(v)[0]
        for v in (queries, rotate_unit_vectors(rng, queries, np.full(2000, 0.95)))
    )
    is_found = (query_probes == neighbor_probes[:, :1]).any(axis=1) | (
        neighbor_probes == query_probes[:, :1]
    ).any(axis=1)
    list_sizes = np.bincount(query_probes[:1000, 0], minlength=len(index.centroids))
    return index, is_found.mean(), list_sizes[query_probes[1000:]].sum() / 1000**2


def test_high_recall_for_out_of_sample_vectors():
    _, recall, _ = measure_index_recall_and_scan_rate(n_vectors=60_000, dimension=256)
    assert recall >= 0.98


def test_inverted_list_count_scales_beyond_sample_size():
    large_index, recall, scan_rate = measure_index_recall_and_scan_rate(
        n_vectors=10**7, dimension=32
    )
    bounded_index, _, bounded_scan_rate = measure_index_recall_and_scan_rate(
        10**7, 32, index_bytes=40_000
    )
    assert (
        len(large_index.centroids) > 2000 and bounded_index.centroids.nbytes <= 40_000
    )
    assert recall >= 0.98 and scan_rate < bounded_scan_rate / 2


def test_list_splitting_preserves_dense_cluster_without_double_counting_links(spark):
    rng = np.random.default_rng(5)
    unit_vectors = l2_normalize(rng.normal(size=(1500, 16)))
    cluster = rotate_unit_vectors(rng, unit_vectors[[0] * 1500], np.full(1500, 0.999))
    vectors = np.vstack(
        [
            unit_vectors,
            rotate_unit_vectors(rng, unit_vectors, np.full(1500, 0.96)),
            cluster,
        ]
    )
    index = fit_index(rng.permutation(vectors)[:200], len(vectors), 0.95, 0.995)
    assert (
        len(index.centroids) > 200 / 8 and len(set(index.probe(cluster)[0][:, 0])) == 1
    )
    actual, expected_links = get_actual_and_expected_links(
        spark, vectors, sample_size=200
    )
    assert actual.n_links.tolist() == expected_links.sum(axis=1).tolist()


def test_dense_cluster_link_counts_are_exact_across_tiles_and_cores(
    spark, no_broadcast
):
    rng = np.random.default_rng(1)
    unit_vectors = l2_normalize(rng.normal(size=(400, 16)))
    cluster = rotate_unit_vectors(
        rng, unit_vectors[[0] * 300], rng.uniform(0.93, 1, 300)
    )
    vectors = np.vstack([unit_vectors, cluster, cluster[[5] * 40]])
    actual, expected_links = get_actual_and_expected_links(
        spark, vectors, tile_bytes=2560, recall=1.0
    )
    assert actual.n_links.tolist() == expected_links.sum(axis=1).tolist()
    assert actual.component_id.tolist() == min_reachable_ids(
        range(len(vectors)), expected_links
    )
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_searches_every_block_of_a_tile(spark):
    vectors = np.random.default_rng(3).normal(size=(2500, 6))
    actual, expected_links = get_actual_and_expected_links(
        spark, vectors, sample_size=8
    )
    assert actual.n_links.tolist() == expected_links.sum(axis=1).tolist()
    assert actual.component_id.tolist() == min_reachable_ids(
        range(len(vectors)), expected_links
    )


def test_handles_edge_case_vectors_and_keys(spark):
    cases = [
        ((1, [1, 0, 0, 0, 0]), (3, 1, True)),
        # Cosine similarity with the first vector is exactly 19/20, the threshold.
        ((2, [19, 6, 1, 1, 1]), (4, 1, False)),
        ((3, [17, 9, 2, 2, 2]), (1, 1, False)),
        ((4, [1e300, 0, 0, 0, 0]), (3, 1, False)),
        ((None, [1e-300, 0, 0, 0, 0]), (3, 1, False)),
        ((5, [1, 0]), (1, 5, True)),
        ((5, [1, 0]), (1, 5, True)),
        ((None, None), (0, None, False)),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, NAN],
        [1, NAN],
        [INF, 0],
    ]
    cases += [
        ((10 + i, vector), (0, 10 + i, True))
        for i, vector in enumerate(invalid_vectors)
    ]
    vectors = with_conflicting_columns(
        embeddings(spark, [row for row, _ in cases], pa.float64())
    )
    expected = [(row[0], *result) for row, result in cases]
    assert as_multiset(group_near_vectors(vectors).collect()) == as_multiset(expected)


def test_recall_is_measured_against_all_rows(spark):
    rows = [
        (1, [1, 0]),
        (2, [9, 1]),
        (3, [9, -1]),
        (4, [0, 1]),
        (5, [1, 0, 0]),
        (6, None),
    ]
    link_counts = create_dataframe(
        spark, "vec_id bigint, n_links bigint", list(enumerate([2, 1, 1, 0, 0, 0], 1))
    )
    assert measure_recall(embeddings(spark, rows), link_counts) == 4 / 6


def test_approximate_distances_are_within_quantization_error():
    unit_vectors = l2_normalize(np.random.default_rng(2).normal(size=(1500, 20)))
    index = fit_index(unit_vectors, len(unit_vectors), min_cosine=0.95, recall=0.99)
    list_vectors = unit_vectors[index.probe(unit_vectors)[0][:, 0] == 3]
    codes, errors = index.encode(list_vectors, np.full(len(list_vectors), 3))
    exact_distances = np.linalg.norm(list_vectors[:, None] - unit_vectors[:100], axis=2)
    assert codes.shape == (len(list_vectors), 3) and 1 < index.n_probes < len(
        index.centroids
    )
    assert (
        np.abs(index.distances(unit_vectors[:100], 3, codes) - exact_distances)
        <= errors[:, None] + 1e-4
    ).all()


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 2.0])]])
def test_empty_and_single_row_inputs_have_no_links(spark, rows):
    actual = group_near_vectors(embeddings(spark, rows)).collect()
    assert actual == [(key, 0, key, True) for key, _ in rows]

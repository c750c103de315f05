"""Find 64-bit fingerprints within a Hamming distance, using the generalised pigeonhole principle.

Split the bits into partitions and assign each a threshold of at least -1, such that
``sum(threshold + 1) == max_distance + 1``. Any two fingerprints within ``max_distance`` are then
within the threshold in at least one partition (Qin et al., "GPH: Similarity Search in Hamming
Space", 2018). Every valid allocation finds all links, so each fingerprint uses the one with the
fewest estimated candidates: it skips partitions where its value is common and probes the others
with a larger radius.
"""

import functools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.batches import (
    Batches,
    Columns,
    map_batches,
    is_run_start,
    columns_to_numpy,
)
from tablewash.llm.components import LINK_SCHEMA, to_star_links
from tablewash.operators.skew import lookup_join
from tablewash.sources.scratch import materialize, materialize_and_count

N_BITS = 64

_ENTRY_SCHEMA = (
    "part int, bucket long, fingerprint long, indexed boolean, probes boolean"
)
_HISTOGRAM_BITS = 12
_ENTRIES_PER_BATCH = 1 << 18
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 8.0


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, with fingerprint histograms over short slices of those bits.

    ``shares[s][d, v]`` is the fraction of fingerprints whose slice ``s`` is at Hamming distance
    ``d`` from value ``v``.
    """

    bits: tuple[int, ...]
    shares: tuple[np.ndarray, ...]

    def candidate_shares(self, prints: np.ndarray) -> np.ndarray:
        """Estimate the candidate fraction per (threshold, fingerprint), assuming independent slices."""
        distance_pmf = np.zeros((len(self.shares[0]), len(prints)))
        distance_pmf[0] = 1
        for bits, table in zip(_histogram_slices(self.bits), self.shares):
            slice_pmf = table[:, _project_bits(prints, bits)]
            distance_pmf = np.array(
                [
                    (distance_pmf[: d + 1] * slice_pmf[d::-1]).sum(axis=0)
                    for d in range(len(table))
                ]
            )
        return distance_pmf.cumsum(axis=0)


def link_fingerprints(
    prints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return links with the same connected components as all pairs within ``max_distance``.

    ``prints`` must be materialized and have a ``fingerprint`` column of distinct values. Buckets
    with more than ``bucket_limit`` members are not compared directly. Fingerprints that belong to
    or probe such a bucket use a meet-in-the-middle search instead: each is expanded to all values
    within half the distance, which keeps the resulting buckets small.
    """
    prints = prints.select("fingerprint")
    n_prints, partitions = fit_partitions(prints, max_distance)
    entries = map_batches(
        prints,
        _partition_entry_batches,
        _ENTRY_SCHEMA,
        partitions=partitions,
        n_prints=n_prints,
    )
    bucket_keys = [
        F.col("fingerprint").bitwiseAND(int(_bit_mask(p.bits))) for p in partitions
    ]
    buckets = prints.select(F.posexplode(F.array(*bucket_keys))).toDF("part", "bucket")
    bucket_sizes = buckets.groupBy("part", "bucket").count()
    hot_buckets, n_hot_buckets = materialize_and_count(
        bucket_sizes.filter(f"count > {bucket_limit}"), F.lit(True)
    )
    if n_hot_buckets:
        hot_prints = lookup_join(
            entries, hot_buckets, ["part", "bucket"], "left_semi"
        ).select("fingerprint")
        half_radius_entries = map_batches(
            materialize(hot_prints.distinct()),
            _half_radius_entry_batches,
            _ENTRY_SCHEMA,
            max_distance=max_distance,
        )
        entries = lookup_join(
            entries, hot_buckets, ["part", "bucket"], "left_anti"
        ).union(half_radius_entries)
    grouped = entries.repartition("part", "bucket")
    grouped = grouped.sortWithinPartitions("part", "bucket", F.desc("indexed"))
    return map_batches(
        grouped, _verify_candidates, LINK_SCHEMA, max_distance=max_distance
    )


def fit_partitions(
    prints: DataFrame, max_distance: int
) -> tuple[int, list[BitPartition]]:
    """Return the fingerprint count and bit partitions fitted to the full table in two aggregations."""
    moments = _sum_over_batches(prints, _bit_moments, (N_BITS + 1) ** 2).reshape(
        N_BITS + 1, N_BITS + 1
    )
    n_prints = int(moments[-1, -1])
    groups = group_correlated_bits(
        moments / max(n_prints, 1), _choose_partition_count(n_prints, max_distance)
    )
    slices = [bits for group in groups for bits in _histogram_slices(group)]
    count_fn = functools.partial(_histograms, slices=slices)
    counts = _sum_over_batches(
        prints, count_fn, len(slices) << _HISTOGRAM_BITS
    ).reshape(len(slices), -1)
    shares = {
        bits: _counts_by_distance(histogram / max(n_prints, 1), max_distance)
        for bits, histogram in zip(slices, counts)
    }
    return n_prints, [
        BitPartition(g, tuple(shares[bits] for bits in _histogram_slices(g)))
        for g in groups
    ]


def group_correlated_bits(moments: np.ndarray, n_groups: int) -> list[tuple[int, ...]]:
    """Build evenly sized bit groups, greedily adding the most correlated unassigned bit to each.

    This concentrates skew in a few partitions, which a fingerprint can skip. ``moments`` holds the
    mean product of each pair of bits, with the per-bit means in its last row.
    """
    means = moments[-1, :-1]
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    abs_corr = np.abs(moments[:-1, :-1] - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    unassigned, groups = list(range(N_BITS)), []
    for size in _even_sizes(N_BITS, n_groups):
        group: list[int] = []
        for _ in range(size):
            group.append(
                unassigned.pop(
                    int(
                        abs_corr[np.ix_(group or unassigned, unassigned)]
                        .sum(axis=0)
                        .argmax()
                    )
                )
            )
        groups.append(tuple(group))
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the cheapest valid thresholds per (partition, fingerprint) and each fingerprint's cost.

    ``costs[p][t, i]`` is the cost of threshold ``t`` in partition ``p`` for fingerprint ``i``; the
    last ``t`` is the maximum distance. Threshold ``t`` uses ``t + 1`` units of the distance budget,
    and -1 has no cost.
    """
    n_units, n_prints = costs[0].shape
    min_costs = np.full((n_units + 1, n_prints), np.inf)
    min_costs[0] = 0
    choices = []
    for cost in costs:
        option_costs = np.full((n_units + 1, *min_costs.shape), np.inf)
        option_costs[0] = min_costs
        for units in range(1, n_units + 1):
            option_costs[units, units:] = min_costs[:-units] + cost[units - 1]
        choices.append(option_costs.argmin(axis=0))
        min_costs = option_costs.min(axis=0)
    remaining_units = np.full(n_prints, n_units)
    thresholds = []
    for choice in reversed(choices):
        units = choice[remaining_units, np.arange(n_prints)]
        thresholds.append(units - 1)
        remaining_units -= units
    return np.array(thresholds[::-1]), min_costs[-1]


def _choose_partition_count(n_prints: int, max_distance: int) -> int:
    """Choose the cheapest number of bit partitions; larger inputs get fewer, wider ones."""

    def estimate_cost(n_groups: int) -> float:
        costs = [
            _hamming_ball_sizes(width, max_distance)
            * (_PROBE_COST + n_prints / 2**width)
            for width in _even_sizes(N_BITS, n_groups)
        ]
        return allocate_thresholds(costs)[1][0]

    return min(range(1, max_distance + 2), key=estimate_cost)


def _partition_entry_batches(
    batches: Batches, partitions: Sequence[BitPartition], n_prints: int
) -> Iterator[Columns]:
    for batch in batches:
        (prints,) = columns_to_numpy(batch, "fingerprint")
        shares = [partition.candidate_shares(prints) for partition in partitions]
        costs = [
            n_prints * share
            + _PROBE_COST * _hamming_ball_sizes(len(partition.bits), len(share) - 1)
            for partition, share in zip(partitions, shares)
        ]
        for partition_id, thresholds in enumerate(allocate_thresholds(costs)[0]):
            for threshold in np.unique(thresholds).tolist():
                selected_prints = prints[thresholds == threshold]
                yield from _generate_bucket_entries(
                    selected_prints,
                    partition_id,
                    partitions[partition_id].bits,
                    0,
                    threshold,
                )


def _half_radius_entry_batches(
    batches: Batches, max_distance: int
) -> Iterator[Columns]:
    for batch in batches:
        (prints,), half_radius = (
            columns_to_numpy(batch, "fingerprint"),
            max_distance // 2,
        )
        yield from _generate_bucket_entries(
            prints, -1, tuple(range(N_BITS)), half_radius, max_distance - half_radius
        )


def _generate_bucket_entries(
    prints: np.ndarray,
    partition_id: int,
    bits: tuple[int, ...],
    index_radius: int,
    probe_radius: int,
) -> Iterator[Columns]:
    """Yield an entry for each fingerprint and each bucket it is indexed in, probes, or both."""
    flip_masks = _flip_masks(bits, max(index_radius, probe_radius))
    radii = np.bitwise_count(flip_masks.view(np.uint64))
    for chunk in np.array_split(
        prints, math.ceil(len(prints) * len(flip_masks) / _ENTRIES_PER_BATCH)
    ):
        yield {
            "part": np.full(len(chunk) * len(flip_masks), partition_id, np.int32),
            "bucket": ((chunk & _bit_mask(bits))[:, None] ^ flip_masks).ravel(),
            "fingerprint": chunk.repeat(len(flip_masks)),
            "indexed": np.tile(radii <= index_radius, len(chunk)),
            "probes": np.tile(radii <= probe_radius, len(chunk)),
        }


def _verify_candidates(batches: Batches, max_distance: int) -> Iterator[Columns]:
    """Compare each probe with its bucket's indexed members and yield links for the matches.

    Members must be sorted first in each bucket, so only they need to be buffered across batches.
    """
    carryover: list[np.ndarray] = []
    for batch in batches:
        columns = columns_to_numpy(batch, *batch.schema.names)
        columns = [np.concatenate(pair) for pair in zip(carryover, columns)] or columns
        partition_ids, buckets, prints, is_indexed, is_probe = columns
        is_bucket_start = is_run_start(partition_ids, buckets)
        group_ids = np.cumsum(is_bucket_start) - 1
        carryover = [
            column[is_indexed & (group_ids == group_ids[-1])] for column in columns
        ]

        is_next_member = np.append(is_indexed & ~is_bucket_start, False)
        probe_indices = np.flatnonzero(is_probe)
        member_indices = np.flatnonzero(is_bucket_start)[group_ids[is_probe]]
        is_active = is_indexed[member_indices]
        matched_pairs = []
        while is_active.any():
            probe_indices = probe_indices[is_active]
            member_indices = member_indices[is_active]
            distances = np.bitwise_count(
                (prints[probe_indices] ^ prints[member_indices]).view(np.uint64)
            )
            is_match = (distances <= max_distance) & (distances > 0)
            matched_pairs.append(
                prints[np.stack([probe_indices[is_match], member_indices[is_match]])]
            )
            member_indices += 1
            is_active = is_next_member[member_indices]
        if matched_pairs:
            yield to_star_links(*np.concatenate(matched_pairs, axis=1))


def _sum_over_batches(prints: DataFrame, count_fn, size: int) -> np.ndarray:
    """Apply ``count_fn`` to each fingerprint batch and sum the resulting arrays of ``size`` counts."""

    def compute_partial_sums(batches: Batches) -> Iterator[Columns]:
        total = sum(
            (count_fn(*columns_to_numpy(b, "fingerprint")) for b in batches),
            np.zeros(size, int),
        )
        yield {"cell": np.flatnonzero(total), "n": total[total > 0]}

    totals = (
        map_batches(prints, compute_partial_sums, "cell long, n long")
        .groupBy("cell")
        .sum("n")
    )
    cells, counts = columns_to_numpy(totals.toArrow(), "cell", "sum(n)")
    return np.bincount(cells, counts, size)


def _bit_moments(prints: np.ndarray) -> np.ndarray:
    bits = np.column_stack(
        [(prints[:, None] >> np.arange(N_BITS)) & 1, np.ones(len(prints))]
    )
    return (bits.T @ bits).astype(np.int64).ravel()


def _histograms(prints: np.ndarray, slices: Sequence[tuple[int, ...]]) -> np.ndarray:
    n_bins = 1 << _HISTOGRAM_BITS
    return np.concatenate(
        [np.bincount(_project_bits(prints, bits), None, n_bins) for bits in slices]
    )


def _counts_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a table where ``[d, v]`` sums the bins at Hamming distance exactly ``d`` from ``v``."""
    table = np.zeros((max_distance + 1, len(histogram)))
    table[0] = histogram
    for bit in range(_HISTOGRAM_BITS):
        table[1:] += table[:-1, np.arange(len(histogram)) ^ (1 << bit)]
    return table


def _project_bits(prints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum(((prints >> bit) & 1) << position for position, bit in enumerate(bits))


def _histogram_slices(bits: tuple[int, ...]) -> list[tuple[int, ...]]:
    return [bits[i : i + _HISTOGRAM_BITS] for i in range(0, len(bits), _HISTOGRAM_BITS)]


def _even_sizes(total: int, n_parts: int) -> list[int]:
    return [(total + part) // n_parts for part in range(n_parts)]


def _hamming_ball_sizes(width: int, max_radius: int) -> np.ndarray:
    """Return the number of ``width``-bit values within each radius, as a column vector."""
    return np.cumsum(
        [[float(math.comb(width, r))] for r in range(max_radius + 1)], axis=0
    )


def _bit_mask(bits: Sequence[int]) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).view(np.int64)


@functools.lru_cache(maxsize=64)
def _flip_masks(bits: tuple[int, ...], radius: int) -> np.ndarray:
    return np.array(
        [
            _bit_mask(subset)
            for n in range(radius + 1)
            for subset in combinations(bits, n)
        ]
    )

"""A product quantization (IVF-PQ) index for unit vectors (Jégou, Douze and Schmid, 2011).

Each vector is assigned to the inverted list of its nearest centroid. Its residual is split into
subspaces, and each subvector is encoded as the index of its nearest codeword.

The target number of lists is about the square root of the row count. When a bounded sample is too
small to train that many centroids, every list is subdivided using one shared set of offsets, which
multiplies the number of lists.
"""

import math
from dataclasses import dataclass

import numpy as np

INDEX_BYTES = 64 << 20

_SUBSPACE_WIDTH = 8
_CODEWORDS = 256
_KMEANS_STEPS = 6
_SAMPLE_PER_LIST = 8
_HOLDOUT_FRACTION = 0.25
_DOT_PRODUCTS_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class Index:
    """An IVF-PQ index: unit centroids, per-subspace codebooks and the number of lists to probe."""

    centroids: np.ndarray
    codebooks: np.ndarray
    n_probes: int

    @property
    def dimension(self) -> int:
        return self.centroids.shape[1]

    def probe(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest list IDs, closest first, and centroid cosine similarities."""
        blocks = _split_into_blocks(
            resize(unit_vectors, self.dimension), self.centroids
        )
        list_ids, cosines = zip(
            *(_top_k(b @ self.centroids.T, self.n_probes) for b in blocks)
        )
        return np.vstack(list_ids), np.vstack(cosines)

    def encode(
        self, unit_vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ code (one byte per subspace) and L2 quantization error."""
        subvectors = self._residual_parts(unit_vectors, list_ids)
        codes = [
            _nearest_centers(subvector, codebook)
            for subvector, codebook in zip(subvectors, self.codebooks)
        ]
        errors = subvectors - np.array(
            [codebook[code] for codebook, code in zip(self.codebooks, codes)]
        )
        return np.array(codes, np.uint8).T, np.sqrt((errors**2).sum(axis=(0, 2)))

    def distances(
        self, unit_vectors: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return asymmetric distances from codes to unquantized queries, indexed by (code, query).

        Query-to-codeword distances are precomputed, so each pair costs one table lookup per
        subspace.
        """
        subvectors = self._residual_parts(unit_vectors, list_id)
        squared_distances = np.tile((subvectors**2).sum(axis=(0, 2)), (len(codes), 1))
        for subvector, codebook, code in zip(subvectors, self.codebooks, codes.T):
            lookup_table = (codebook**2).sum(axis=1, keepdims=True) - (
                2 * codebook
            ) @ subvector.T
            squared_distances += lookup_table[code]
        return np.sqrt(np.maximum(squared_distances, 0))

    def _residual_parts(
        self, unit_vectors: np.ndarray, list_ids: np.ndarray | int
    ) -> np.ndarray:
        return _split_subspaces(
            resize(unit_vectors, self.dimension) - self.centroids[list_ids]
        )


def fit_index(
    sample: np.ndarray,
    n_vectors: int,
    min_cosine: float,
    recall: float,
    index_bytes: int = INDEX_BYTES,
) -> Index:
    """Fit an index sized for ``n_vectors`` on a sample of unit vectors.

    The probe count is tuned to reach ``recall`` for pairs with similarity exactly ``min_cosine``.
    Recall is measured on a holdout set: centroids are closer to their training vectors than to
    unseen ones, so the training set would underestimate the number of probes needed.
    The centroids use at most ``index_bytes``, unless a single centroid exceeds it.
    """
    rng = np.random.default_rng(0)
    holdout, sample = np.split(
        rng.permutation(sample), [int(len(sample) * _HOLDOUT_FRACTION)]
    )
    n_lists = max(1, min(math.isqrt(n_vectors), index_bytes // sample[0].nbytes))
    n_coarse_lists = max(1, min(n_lists, len(sample) // _SAMPLE_PER_LIST))
    centroids = _kmeans(
        sample, _deduplicate_seeds(sample[:n_coarse_lists], min_cosine), on_sphere=True
    )
    centroids = _split_lists(
        sample, centroids, min(n_lists // n_coarse_lists, n_coarse_lists), min_cosine
    )
    subvectors = _split_subspaces(
        sample - centroids[_nearest_centers(sample, centroids)]
    )
    seed_indices = rng.permutation(len(sample))[:_CODEWORDS]
    codebooks = np.array(
        [
            _kmeans(subvector, subvector[seed_indices], on_sphere=False)
            for subvector in subvectors
        ]
    )
    return Index(
        centroids, codebooks, _estimate_n_probes(holdout, centroids, min_cosine, recall)
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def resize(vectors: np.ndarray, dimension: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``dimension``; neither increases pairwise distances."""
    return np.pad(
        vectors[:, :dimension], [(0, 0), (0, max(0, dimension - vectors.shape[1]))]
    )


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    n_subspaces = math.ceil(vectors.shape[1] / _SUBSPACE_WIDTH)
    subvectors = resize(vectors, n_subspaces * _SUBSPACE_WIDTH).reshape(
        len(vectors), n_subspaces, -1
    )
    return np.ascontiguousarray(subvectors.transpose(1, 0, 2), np.float32)


def _split_into_blocks(points: np.ndarray, centers: np.ndarray) -> list[np.ndarray]:
    """Split ``points`` into blocks to bound the size of each matrix product with ``centers``."""
    block_size = max(1, _DOT_PRODUCTS_PER_BLOCK // len(centers))
    return np.split(points, range(block_size, len(points), block_size))


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's ``k`` largest entries, in descending order."""
    indices = np.argpartition(-values, k - 1, axis=1)[:, :k]
    order = np.argsort(-np.take_along_axis(values, indices, axis=1), axis=1)
    indices = np.take_along_axis(indices, order, axis=1)
    return indices, np.take_along_axis(values, indices, axis=1)


def _nearest_centers(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    half_squared_norms = (centers**2).sum(axis=1) / 2
    blocks = _split_into_blocks(points, centers)
    return np.concatenate(
        [(b @ centers.T - half_squared_norms).argmax(axis=1) for b in blocks]
    )


def _deduplicate_seeds(seeds: np.ndarray, min_cosine: float) -> np.ndarray:
    """Drop near duplicates of earlier seeds, so each near-duplicate cluster gets a single list."""
    return seeds[
        [not (seeds[:i] @ seed >= min_cosine).any() for i, seed in enumerate(seeds)]
    ]


def _split_lists(
    sample: np.ndarray, centroids: np.ndarray, split_factor: int, min_cosine: float
) -> np.ndarray:
    """Return the centroids plus up to ``split_factor - 1`` offset centroids around each.

    Near duplicates of a centroid are excluded when fitting the offsets, so they stay in its list.
    Splitting requires at least two offsets: a single one would be the mean, which is about zero.
    """
    assigned_centroids = centroids[_nearest_centers(sample, centroids)]
    cosines = (sample * assigned_centroids).sum(axis=1)
    is_dissimilar = cosines < min_cosine
    if min(split_factor - 1, np.count_nonzero(is_dissimilar)) < 2:
        return centroids
    orthogonal_residuals = (sample - cosines[:, None] * assigned_centroids)[
        is_dissimilar
    ]
    offsets = _kmeans(
        orthogonal_residuals, orthogonal_residuals[: split_factor - 1], on_sphere=False
    )
    subcentroids = cosines[is_dissimilar].mean() * centroids[:, None] + offsets
    return np.vstack(
        [centroids, l2_normalize(subcentroids.reshape(-1, sample.shape[1]))]
    )


def _kmeans(points: np.ndarray, centers: np.ndarray, on_sphere: bool) -> np.ndarray:
    for _ in range(_KMEANS_STEPS):
        labels = _nearest_centers(points, centers)
        sizes = np.bincount(labels, None, len(centers))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, coords, len(centers)) for coords in points.T]
        )
        means = np.where(sizes > 0, sums / np.maximum(sizes, 1), centers).astype(
            points.dtype
        )
        centers = l2_normalize(means) if on_sphere else means
    return centers


def _estimate_n_probes(
    sample: np.ndarray, centroids: np.ndarray, min_cosine: float, recall: float
) -> int:
    """Estimate the probes needed to reach ``recall`` on synthetic pairs at ``min_cosine``.

    Each pair is a sample vector and a copy of it rotated towards another sample vector.
    """
    # Add one worst-case pair that needs every list, so a small sample cannot overstate recall.
    ranks = [[len(centroids) - 1]]
    rotation_targets = np.roll(sample, 1, axis=0)
    for unit_vectors, targets in zip(
        _split_into_blocks(sample, centroids),
        _split_into_blocks(rotation_targets, centroids),
    ):
        orthogonal = l2_normalize(
            targets - unit_vectors * (unit_vectors * targets).sum(axis=1, keepdims=True)
        )
        rotated = min_cosine * unit_vectors + math.sqrt(1 - min_cosine**2) * orthogonal
        cosines = unit_vectors @ centroids.T
        rotated_cosines = rotated @ centroids.T
        ranks.append(
            np.minimum(
                _rank_of_best(rotated_cosines, cosines),
                _rank_of_best(cosines, rotated_cosines),
            )
        )
    return int(np.quantile(np.concatenate(ranks), recall, method="higher")) + 1


def _rank_of_best(
    selection_scores: np.ndarray, ranking_scores: np.ndarray
) -> np.ndarray:
    best_indices = selection_scores.argmax(axis=1)[:, None]
    return (
        ranking_scores > np.take_along_axis(ranking_scores, best_indices, axis=1)
    ).sum(axis=1)

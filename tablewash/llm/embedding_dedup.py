"""Near-duplicate detection for embeddings: product-quantisation search with exact cosine reranking.

Every distinct vector is a member of one inverted list and probes its nearest lists. A probe is
compared with the members' PQ codes by table lookup. Candidates that the triangle inequality cannot
prune, given that distance and the code's quantisation error, are reranked exactly, so a link is
missed only if neither vector probes the other's list.

Three optimisations limit the cost of dense clusters. Exact duplicates are collapsed first. Long
lists are searched in tiles. And the *core* of a list, the members within half the threshold angle
of its centroid, is stored separately: its members are guaranteed to link with each other, so they
need no comparison, and few other vectors are close enough to have to probe it.
"""

import itertools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.llm.batches import Batches, Columns, map_batches, columns_to_numpy
from tablewash.llm.components import label_connected_components, to_star_links
from tablewash.llm.quantization import INDEX_BYTES, Index, fit_index, l2_normalize
from tablewash.llm.staging import freeing_shuffles, sample_by_hash
from tablewash.operators.skew import lookup_join
from tablewash.operators.totals import sum_or_zero, union_all
from tablewash.schema import require_columns
from tablewash.sources.scratch import (
    materialize,
    materialize_and_count,
    coalesce_small_partitions,
)

_INDEX_SCHEMA = (
    "node long, copies long, vector array<{}>, "
    "home int, probes array<int>, code binary, error float"
)
_SEARCH_RESULT_SCHEMA = "node long, n_links long, root long"
_VECTOR_BATCH_SIZE = 512
# Number of replicas of the table, as members and probes, that are shuffled at once.
_REPLICAS_PER_WAVE = 2
# Block sizes: the number of members and of probes compared at once.
group_near_duplicate_vectors = (2048, 512)
# Tolerances for rounding error in the single-precision lookup tables and in angles.
_DISTANCE_MARGIN, _ANGLE_MARGIN = 5e-3, 1e-6


def group_near_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.995,
    sample_size: int = 32_768,
    tile_bytes: int = 16 << 20,
    index_bytes: int = INDEX_BYTES,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns one row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their double-precision cosine similarity is at least ``min_cosine``.
    ``n_links`` counts a vector's direct links. ``component_id`` is the minimum key in the
    component, and the row with that key is ``kept``. There are no false positives, and ``recall``
    is the target recall for the weakest true links. The index is fitted on at most ``sample_size``
    distinct vectors, but every vector is indexed and queried. A task holds at most ``index_bytes``
    of centroids, about ``tile_bytes`` of members, and four times that of probes.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links.
    Vectors of different dimensions are never linked. Duplicate rows each get an output row and are
    linked to each other. A null key is passed through and is never kept; ``component_id`` is null
    only if all keys in the component are null. Empty input returns no rows. Other columns are
    ignored.
    """
    require_columns(vectors, key, vector)
    if not (0 < min_cosine < 1 and 0 < recall <= 1):
        raise ValueError("expected 0 < min_cosine < 1 and 0 < recall <= 1")
    if min(sample_size, tile_bytes, index_bytes) < 1:
        raise ValueError("sample_size, tile_bytes and index_bytes must be positive")
    precision = "float" if dict(vectors.dtypes)[vector] == "array<float>" else "double"
    rows = vectors.select(
        F.col(key).cast("long").alias("vec_id"),
        _valid_vector_or_null(F.col(vector).cast(f"array<{precision}>")).alias(
            "vector"
        ),
    )
    with freeing_shuffles(vectors.sparkSession):
        nodes, n_nodes = materialize_and_count(
            rows.dropna(subset="vector")
            .groupBy("vector")
            .agg(F.count("*").alias("copies"), F.min("vec_id").alias("lowest_id"))
            .withColumn("node", F.monotonically_increasing_id()),
            F.lit(True),
        )
        index = fit_index(
            _sample_unit_vectors(nodes, n_nodes, sample_size),
            n_nodes,
            min_cosine,
            recall,
            index_bytes,
        )
        search_kwargs = {"index": index, "min_cosine": min_cosine}
        indexed = materialize(
            map_batches(
                nodes, _index_batches, _INDEX_SCHEMA.format(precision), **search_kwargs
            )
        )
        search_links = _search_lists(indexed, tile_bytes, **search_kwargs)
        links = search_links.union(materialize(_links_within_cores(indexed)))
        components = label_connected_components(
            nodes.select("node", "lowest_id"), links.select("node", "root")
        )
        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        results = materialize(
            nodes.join(components, "node").join(degrees, "node", "left")
        )
    component_id = F.coalesce("component_id", "vec_id")
    return coalesce_small_partitions(lookup_join(rows, results, ["vector"])).select(
        "vec_id",
        (F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def measure_recall(
    vectors: DataFrame,
    grouped: DataFrame,
    min_cosine: float = 0.95,
    n_queries: int = 2048,
    key: str = "vec_id",
    vector: str = "embedding",
) -> float:
    """Estimate the link recall of ``grouped``, the output of ``group_near_vectors``.

    Up to ``n_queries`` vectors, sampled by hash of their unique key, are compared with all rows by
    blockwise brute-force search. Returns 1 if the sampled vectors have no links.
    """
    valid_vector = _valid_vector_or_null(F.col(vector).cast("array<double>")).alias(
        "vector"
    )
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), valid_vector).dropna(
        subset="vector"
    )
    sample = sample_by_hash(rows.dropna(), "vec_id", rows.count(), n_queries)
    queries = (
        grouped.select("vec_id", "n_links")
        .join(F.broadcast(sample), "vec_id")
        .toArrow()
    )
    counts = map_batches(
        rows, _count_exact_links, "n long", queries=queries, min_cosine=min_cosine
    )
    n_true_links = counts.agg(sum_or_zero("n")).first()[0] - queries.num_rows
    return pc.sum(queries["n_links"]).as_py() / n_true_links if n_true_links else 1.0


def _count_exact_links(
    batches: Batches, queries: pa.Table, min_cosine: float
) -> Iterator[Columns]:
    query_blocks = [
        _to_scaled_matrix(block["vector"])
        for block in _split_by_dimension(queries.to_batches())
    ]
    for rows in _split_by_dimension(batches):
        matrix = _to_scaled_matrix(rows["vector"])
        cosines = (
            _cosine_similarities(matrix, block)
            for block in query_blocks
            if block.shape[1] == matrix.shape[1]
        )
        yield {"n": [sum(np.count_nonzero(block >= min_cosine) for block in cosines)]}


def _valid_vector_or_null(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite & F.exists(vector, lambda x: x != 0), vector)


def _sample_unit_vectors(
    nodes: DataFrame, n_nodes: int, sample_size: int
) -> np.ndarray:
    """Hash-sample up to ``sample_size`` unit vectors, keeping the most common dimension."""
    if not n_nodes:
        return np.ones((1, 1))
    sample = sample_by_hash(
        nodes.select("vector"), "vector", n_nodes, sample_size
    ).toArrow()[0]
    dims = pc.list_value_length(sample)
    most_common_dim = Counter(dims.to_pylist()).most_common(1)[0][0]
    return l2_normalize(
        _to_scaled_matrix(sample.filter(pc.equal(dims, most_common_dim)))
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaled by powers of two so squares cannot overflow."""
    values = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _index_batches(
    batches: Batches, index: Index, min_cosine: float
) -> Iterator[Columns]:
    """Assign each vector its inverted list (``home``), PQ code and lists to probe (``probes``).

    Centroid ``c`` maps to list ``2c``, and its core to list ``2c + 1``.
    """
    max_angle = math.acos(min_cosine)
    for rows in _split_by_dimension(batches):
        unit_vectors = l2_normalize(_to_scaled_matrix(rows["vector"]))
        nearest, cosines = index.probe(unit_vectors)
        angles = np.arccos(np.clip(cosines, -1, 1))
        in_core = angles[:, 0] < max_angle / 2 - _ANGLE_MARGIN
        near_core = angles < 1.5 * max_angle + _ANGLE_MARGIN
        near_core[in_core, 0] = False
        codes, errors = index.encode(unit_vectors, nearest[:, 0])
        yield dict(zip(rows.schema.names, rows.columns)) | {
            "home": 2 * nearest[:, 0] + in_core,
            "probes": [
                [*2 * c, *2 * c[mask] + 1] for c, mask in zip(nearest, near_core)
            ],
            "code": [code.tobytes() for code in codes],
            "error": errors,
        }


def _split_by_dimension(batches: Batches) -> Batches:
    for batch in batches:
        for offset in range(0, batch.num_rows, _VECTOR_BATCH_SIZE):
            rows = batch.slice(offset, _VECTOR_BATCH_SIZE)
            dims = pc.list_value_length(rows["vector"])
            yield from (rows.filter(pc.equal(dims, dim)) for dim in dims.unique())


def _search_lists(
    indexed: DataFrame, tile_bytes: int, index: Index, min_cosine: float
) -> DataFrame:
    """Run ``_search_tile`` on every tile and union the results.

    A vector is replicated to every list that it probes. Lists are therefore searched in waves, each
    materialized before the next is shuffled, so disk usage does not grow with the number of probes.
    """
    tiles = _assign_tiles(indexed, math.ceil(tile_bytes / (8 * index.dimension)))
    n_waves = math.ceil((1 + index.n_probes) / _REPLICAS_PER_WAVE)

    def search_wave(wave: int) -> DataFrame:
        wave_tiles = tiles.filter(F.pmod(F.xxhash64("list"), F.lit(n_waves)) == wave)
        by_tile = wave_tiles.groupBy("list", "member_tile", "probe_tile", "length")
        return by_tile.applyInArrow(
            lambda tile: _search_tile(tile, index, min_cosine), _SEARCH_RESULT_SCHEMA
        )

    return union_all(materialize(search_wave(wave)) for wave in range(n_waves))


def _assign_tiles(indexed: DataFrame, tile_size: int) -> DataFrame:
    """Split each list into bounded tiles, with every member-probe pair in exactly one tile."""
    members = indexed.select(
        "*", F.col("home").alias("list"), F.lit(True).alias("is_member")
    )
    probes = indexed.select("*", F.explode("probes").alias("list"), F.lit(False))
    null_member_cols = dict.fromkeys(("probes", "code", "error"), F.lit(None))
    entries = members.union(probes.withColumns(null_member_cols))
    tile_counts = entries.groupBy("list").agg(
        F.ceil(F.count_if("is_member") / tile_size).alias("n_member_tiles"),
        F.ceil(F.count_if(~F.col("is_member")) / (4 * tile_size)).alias(
            "n_probe_tiles"
        ),
    )
    tile_counts = materialize(
        tile_counts.filter("n_member_tiles > 0 AND n_probe_tiles > 0")
    )

    def explode_tile_ids(n_tiles_col: str, is_hashed_side: Column) -> Column:
        hashed_tile = F.array(F.pmod(F.xxhash64("node"), n_tiles_col))
        return F.explode(
            F.when(is_hashed_side, hashed_tile).otherwise(
                F.sequence(F.lit(0), F.col(n_tiles_col) - 1)
            )
        )

    return (
        lookup_join(entries, tile_counts, ["list"], "inner")
        .withColumn(
            "member_tile", explode_tile_ids("n_member_tiles", F.col("is_member"))
        )
        .withColumn(
            "probe_tile", explode_tile_ids("n_probe_tiles", ~F.col("is_member"))
        )
        .withColumn("length", F.size("vector"))
        .drop("n_member_tiles", "n_probe_tiles")
    )


def _search_tile(tile: pa.Table, index: Index, min_cosine: float) -> pa.Table:
    """Return each linked vector's link count and minimum reachable node within this tile."""
    sides = (
        tile.filter(mask) for mask in (tile["is_member"], pc.invert(tile["is_member"]))
    )
    blocks = (
        side.combine_chunks().to_batches(n)
        for side, n in zip(sides, group_near_duplicate_vectors)
    )
    edges = np.zeros((2, 0), np.int64)
    n_links = Counter()
    for members, probes in itertools.product(*blocks):
        cosines = _rerank(
            members, probes, _candidate_mask(members, probes, index, min_cosine)
        )
        rows, columns = np.nonzero(cosines >= min_cosine)
        if len(rows):
            n_links.update(_weighted_degrees(members, rows, probes, columns))
            n_links.update(_weighted_degrees(probes, columns, members, rows))
            new_edges = [
                members["node"].to_numpy()[rows],
                probes["node"].to_numpy()[columns],
            ]
            edges = np.array(
                list(to_star_links(*np.hstack([edges, new_edges])).values())
            )
    roots = dict(zip(*edges.tolist()))
    columns = [
        list(n_links),
        list(n_links.values()),
        [roots.get(n, n) for n in n_links],
    ]
    return pa.table(
        [pa.array(c, pa.int64()) for c in columns], ["node", "n_links", "root"]
    )


def _weighted_degrees(
    src: pa.RecordBatch,
    src_indices: np.ndarray,
    dst: pa.RecordBatch,
    dst_indices: np.ndarray,
) -> dict[int, int]:
    """Return the degree of each linked ``src`` node, weighting each neighbour by its row count."""
    degrees = np.bincount(
        src_indices, dst["copies"].to_numpy()[dst_indices], len(src)
    ).astype(int)
    return dict(
        zip(src["node"].to_numpy()[degrees > 0].tolist(), degrees[degrees > 0].tolist())
    )


def _candidate_mask(
    members: pa.RecordBatch, probes: pa.RecordBatch, index: Index, min_cosine: float
) -> np.ndarray:
    """Return a member-by-probe mask of pairs within the PQ distance bound that this tile counts.

    A pair whose vectors probe each other's lists appears twice. To avoid double counting, it is
    included only where the probe has the lower node id.
    """
    member_nodes, errors, list_ids = columns_to_numpy(members, "node", "error", "list")
    probe_nodes, probe_list_ids = columns_to_numpy(probes, "node", "home")
    codes = np.frombuffer(b"".join(members["code"].to_pylist()), np.uint8).reshape(
        len(errors), -1
    )
    distances = index.distances(
        l2_normalize(_to_scaled_matrix(probes["vector"])), list_ids[0] // 2, codes
    )
    max_distances = math.sqrt(2 - 2 * min_cosine) + errors[:, None] + _DISTANCE_MARGIN
    is_mutual = _probe_mask(members["probes"], probe_list_ids)
    return (distances <= max_distances) & (
        ~is_mutual | (probe_nodes < member_nodes[:, None])
    )


def _probe_mask(probed_lists: pa.ListArray, list_ids: np.ndarray) -> np.ndarray:
    """Return a mask where ``[i, j]`` is true if ``probed_lists[i]`` contains ``list_ids[j]``."""
    unique_ids, inverse = np.unique(list_ids, return_inverse=True)
    # The extra last column is a catch-all for probed lists that are not in ``list_ids``.
    mask = np.zeros((len(probed_lists), len(unique_ids) + 1), bool)
    columns = pc.index_in(probed_lists.flatten(), pa.array(unique_ids)).fill_null(-1)
    mask[probed_lists.value_parent_indices(), columns] = True
    return mask[:, inverse]


def _rerank(
    members: pa.RecordBatch, probes: pa.RecordBatch, is_candidate: np.ndarray
) -> np.ndarray:
    """Return the exact cosine similarity of each candidate pair, and 0 for all other pairs."""
    cosines = np.zeros(is_candidate.shape)
    rows, columns = (np.flatnonzero(is_candidate.any(axis=axis)) for axis in (1, 0))
    if len(rows):
        left = _to_scaled_matrix(members["vector"].take(rows))
        right = _to_scaled_matrix(probes["vector"].take(columns))
        cosines[np.ix_(rows, columns)] = _cosine_similarities(left, right)
    return cosines * is_candidate


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _links_within_cores(indexed: DataFrame) -> DataFrame:
    members = indexed.filter("home % 2 = 1").select("node", "copies", "home")
    cores = members.groupBy("home").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    joined = lookup_join(members, materialize(cores), ["home"])
    return joined.select(
        "node", (F.col("size") - F.col("copies")).alias("n_links"), "root"
    )

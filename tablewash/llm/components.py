"""Connected components that avoid shuffling every edge of a dense component."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.batches import (
    Batches,
    Columns,
    chunk_by_weight,
    map_batches,
    columns_to_numpy,
)
from tablewash.operators.graph import connected_components
from tablewash.operators.skew import lookup_join
from tablewash.sources.scratch import materialize

LINK_SCHEMA = "node long, root long"

_LINK_BATCH_SIZE = 1 << 20


def to_star_links(left: np.ndarray, right: np.ndarray) -> Columns:
    """Reduce each component to a star: one link from each non-root ``node`` to the minimum node."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = nodes[roots] != nodes
    return {"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]}


def label_connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (minimum node) and ``component_id`` (minimum id).

    ``nodes`` must have ``node`` and ``lowest_id``, the minimum id of the rows the node represents.
    Each task first reduces its links to stars locally, so few distributed iterations are needed.
    """
    star_links = map_batches(
        links.hint("rebalance", "node"), _to_star_link_batches, LINK_SCHEMA
    )
    assignments = materialize(
        nodes.join(connected_components(star_links), "node", "left").select(
            "node", "lowest_id", F.coalesce("component", "node").alias("component")
        )
    )
    component_ids = assignments.groupBy("component").agg(
        F.min("lowest_id").alias("id"), F.count("*").alias("n")
    )
    labeled = lookup_join(
        assignments, materialize(component_ids.filter("n > 1").drop("n")), ["component"]
    )
    return materialize(
        labeled.select(
            "node", "component", F.coalesce("id", "lowest_id").alias("component_id")
        )
    )


def _to_star_link_batches(batches: Batches) -> Iterator[Columns]:
    for chunk in chunk_by_weight(batches, len, _LINK_BATCH_SIZE):
        yield to_star_links(
            *columns_to_numpy(pa.Table.from_batches(chunk), "node", "root")
        )

"""Graph traversal for paths of any length in a logarithmic number of iterations.

Each iteration runs a few joins and aggregations and checkpoints the result to shared scratch space,
so no component is collected in a single task and a lost executor costs at most one iteration. Each
checkpoint releases the previous one. While the table is large, converged rows are stored separately
to avoid rewriting them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.operators.skew import is_broadcastable, lookup_join
from tablewash.operators.totals import union_all
from tablewash.sources.scratch import IterationState, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component``.

    A component is identified by its minimum node, which is omitted from the result. This alternates
    the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which never increase the number of edges.
    """
    endpoint_cols = edges.columns
    graph = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    graph = graph.filter(F.col("high") != F.col("low")).distinct()
    state, converged_dfs = IterationState(), []
    graph, n_moved = state.save(graph, F.lit(True))
    while n_moved:
        next_graph = _small_star(_large_star(graph), keys_like=graph)
        graph, n_moved = state.save(next_graph, F.col("moved"))
        if n_moved and not is_broadcastable(graph):
            # A star has converged if its center is not an endpoint of any edge that just changed.
            active_nodes = graph.filter("moved").select(
                F.explode(F.array("high", "low")).alias("low")
            )
            active_nodes = materialize(active_nodes.distinct())
            converged_dfs.append(
                materialize(lookup_join(graph, active_nodes, ["low"], "left_anti"))
            )
            graph, _ = state.save(
                lookup_join(graph, active_nodes, ["low"], "left_semi"), F.col("moved")
            )
    return union_all([graph, *converged_dfs]).selectExpr(
        "high AS node", "low AS component"
    )


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Return each ``node``, its ``root`` and the number of ``hops`` between them, given a
    two-column DataFrame that maps each node to a single parent.

    A root has no parent. A cycle is broken by making its minimum node the root.
    """
    walks = _extend_until_done(_init_walks(pointers.toDF("node", "parent")))
    # A cyclic walk overshoots its root, but the distance is known if the root is the minimum node
    # visited. The few walks that visited a lower node are rerun until they reach a resolved walk.
    is_resolved = ~F.col("circles") | (F.col("lowest") == F.col("target"))
    hops = F.expr(
        "CASE WHEN node = target THEN 0 WHEN circles THEN lowest_at ELSE hops END"
    )
    resolved = walks.filter(is_resolved).withColumn("hops", hops)
    unresolved = walks.filter(~is_resolved)
    if not unresolved.isEmpty():
        completed = resolved.withColumn("lowest", F.lit(None))
        resolved = _extend_until_done(_init_walks(unresolved).unionByName(completed))
    return resolved.filter("hops > 0").selectExpr("node", "target AS root", "hops")


def _lowest_neighbors(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbors to its lowest neighbor."""
    return lookup_join(edges, _lowest_neighbors(edges, "low"), ["low"]).select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame, keys_like: DataFrame) -> DataFrame:
    """Connect each node's other lower neighbors to its lowest neighbor."""
    needs_relink = F.col("low") != F.col("lowest")
    lowest_neighbors = _lowest_neighbors(edges, "high")
    return (
        lookup_join(edges, lowest_neighbors, ["high"], keys_like=keys_like)
        .groupBy(
            F.when(needs_relink, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("lowest").alias("low"),
        )
        .agg(F.bool_or(F.col("moved") | needs_relink).alias("moved"))
    )


def _init_walks(pointers: DataFrame) -> DataFrame:
    """Initialize a one-hop walk from each node to its parent.

    A walk reaches ``target`` after ``hops`` and first visits its ``lowest`` node at ``lowest_at``.
    Once ``ended`` is set, the target is the root. If ``circles`` is also set, the walk entered a
    cycle and the root is that cycle's minimum node.
    """
    return pointers.selectExpr(
        "node",
        "parent",
        "parent AS target",
        "1L AS hops",
        "parent AS lowest",
        "1L AS lowest_at",
        "false AS ended",
        "false AS circles",
    )


def _extend_until_done(walks: DataFrame) -> DataFrame:
    """Run pointer jumping until all walks end, at least doubling active walks in each iteration."""
    is_active = ~F.col("ended")
    state = IterationState()
    completed_dfs = []
    walks, n_active = state.save(walks, is_active)
    while n_active:
        lookup = union_all([walks, *completed_dfs])
        extended = walks.filter(is_active)
        ended = walks.filter("ended")
        if is_broadcastable(lookup):
            # An extra broadcast join is much cheaper than an extra iteration.
            extended = _extend_walks(
                _extend_walks(_extend_walks(extended, lookup), lookup), lookup
            ).unionByName(ended)
        else:
            extended = _extend_walks(extended, lookup)
            completed_dfs.append(materialize(ended))
        walks, n_active = state.save(extended, is_active)
    return union_all([walks, *completed_dfs])


def _extend_walks(walks: DataFrame, lookup: DataFrame) -> DataFrame:
    """Extend each active walk by its target's walk in ``lookup``, unless the target is a root."""
    keyed_walks = walks.selectExpr("*", "if(ended, NULL, target) AS stop")
    return (
        lookup_join(
            keyed_walks,
            lookup.selectExpr("node AS stop", "struct(*) AS next"),
            ["stop"],
        )
        # A node that is the minimum of both segments was visited twice, so it is a cycle's minimum.
        .selectExpr("*", "lowest <=> next.lowest AS repeats").selectExpr(
            "node",
            "parent",
            "if(repeats, lowest, coalesce(next.target, target)) AS target",
            "hops + coalesce(next.hops, 0) AS hops",
            "least(lowest, next.lowest) AS lowest",
            "if(next.lowest < lowest, hops + next.lowest_at, lowest_at) AS lowest_at",
            "repeats OR coalesce(next.ended, true) AS ended",
            "repeats OR coalesce(next.circles, circles) AS circles",
        )
    )

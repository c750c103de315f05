"""Evaluate and apply requests to merge one row into another.

Requests have the columns ``request_id`` (increasing in submission order), ``keep_id`` and
``drop_id``. A merge deletes the ``drop_id`` row and leaves the ``keep_id`` row unchanged.
"""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.operators.foreign_keys import flag_orphan_keys
from tablewash.operators.graph import connected_components, resolve_roots
from tablewash.operators.skew import lookup_join
from tablewash.operators.totals import any_true, union_all
from tablewash.schema import require_columns
from tablewash.sources.scratch import materialize, materialize_and_count

_REQUEST = ["request_id", "keep_id", "drop_id"]

# Replay passes between attempts to resolve dependency chains; one attempt costs about this many.
_PATIENCE = 8


def validate_requests(requests: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Add each request's ``status``: ``incomplete``, ``not_found``, or null if both rows exist."""
    flags = {"keep_unknown": "keep_id", "drop_unknown": "drop_id"}
    status = F.when(F.isnull("keep_id") | F.isnull("drop_id"), "incomplete").when(
        F.col("keep_unknown") | F.col("drop_unknown"), "not_found"
    )
    return flag_orphan_keys(requests, flags, df, key).select(
        *_REQUEST, status.alias("status")
    )


def evaluate_merges_in_batch(requests: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Return the ``status`` of each request when all are applied at once.

    A request is ``merged`` unless it fails ``validate_requests``, is a ``self_merge``, or another
    request would drop its ``keep_id`` row (``keeper_dropped``). This prevents a cycle from deleting
    every copy of a row.
    """
    self_merge = F.when(F.col("keep_id") == F.col("drop_id"), "self_merge")
    validated = validate_requests(requests, df, key)
    validated = materialize(
        validated.withColumn("status", F.coalesce("status", self_merge))
    )
    dropped_ids = (
        validated.filter(F.isnull("status"))
        .select(F.col("drop_id").alias("keep_id"))
        .distinct()
    )
    conflicts = dropped_ids.withColumn("clash", F.lit("keeper_dropped"))
    status = F.coalesce("status", "clash", F.lit("merged"))
    return lookup_join(validated, conflicts, ["keep_id"]).select(
        *_REQUEST, status.alias("status")
    )


def evaluate_merges_in_order(
    requests: DataFrame, df: DataFrame, key: str, requests_per_task: int = 250_000
) -> DataFrame:
    """Return the ``status`` of each request when applied sequentially in submission order.

    A request is ``merged`` if both its rows still exist when it runs. Joins resolve the common case
    in which no earlier request could have deleted either row. The remaining requests form conflict
    groups (the ``tangle`` column) of requests that can affect each other, and these groups are
    replayed in parallel in one pass. Only groups larger than ``requests_per_task`` are split into
    consecutive ranges. Requests that depend on an earlier range stay pending, so each pass resolves
    at least the first range. Chains that span many ranges are resolved by pointer jumping instead.
    """
    is_pending = F.isnull("status")
    validated = materialize(validate_requests(requests, df, key))
    resolved_dfs = [validated.filter(~is_pending)]
    first_pass = _with_row_states(validated).select(*_REQUEST, _independent_status())
    latest, n_pending = materialize_and_count(first_pass, is_pending)
    conflict_groups = (
        _find_conflict_groups(latest, requests_per_task)
        if n_pending > requests_per_task
        else None
    )
    while n_pending:
        # Pending requests have been checked against all deletions except those from the last pass.
        contested = _with_row_states(latest)
        n_ranges = math.ceil(n_pending / requests_per_task)
        if len(resolved_dfs) % _PATIENCE == 0 and n_ranges > _PATIENCE:
            evaluated = _resolve_dependency_chains(contested)
        elif n_ranges > 1:
            evaluated = _replay_ranges(
                contested.join(conflict_groups, "request_id"), n_ranges
            )
        else:
            evaluated = _replay_ranges(
                contested.selectExpr("*", "0 AS tangle", "0 AS cut_at"), 1
            )
        resolved_dfs.append(latest.filter(~is_pending))
        latest, n_pending = materialize_and_count(evaluated, is_pending)
    return union_all([latest, *resolved_dfs])


def drop_merged(df: DataFrame, key: str, evaluated: DataFrame) -> DataFrame:
    """Remove the ``drop_id`` row of each evaluated request whose status is ``merged``."""
    deleted_keys = evaluated.filter(F.col("status") == "merged").select(
        F.col("drop_id").alias(key)
    )
    return df.join(deleted_keys.distinct(), key, "left_anti").select(df.columns)


def merge_rows(df: DataFrame, key: str, requests: DataFrame) -> DataFrame:
    """Apply a batch of requests at once, following the rules of ``evaluate_merges_in_batch``."""
    return drop_merged(df, key, evaluate_merges_in_batch(requests, df, key))


def resolve_merge_chains(requests: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Map each dropped ``key`` to its final ``survivor_id`` and the number of ``hops`` to it.

    Each row follows the earliest request that drops it. In a cycle, the minimum key survives.
    """
    valid_requests = validate_requests(requests, df, key).filter(
        F.isnull("status") & (F.col("keep_id") != F.col("drop_id"))
    )
    pointers = valid_requests.groupBy("drop_id").agg(F.min_by("keep_id", "request_id"))
    return resolve_roots(pointers).toDF(key, "survivor_id", "hops")


def remap_keys(
    df: DataFrame, columns: Sequence[str], survivors: DataFrame
) -> DataFrame:
    """Replace the keys in ``columns`` with their survivor IDs from ``resolve_merge_chains``.

    Adds a ``redirected`` flag indicating whether any key in the row changed.
    """
    require_columns(df, *columns)
    key_mapping = survivors.select(survivors.columns[0], "survivor_id")
    joined = df
    for name in columns:
        joined = lookup_join(
            joined, key_mapping.toDF(name, f"_new_{name}"), [name], keys_like=df
        )
    updates = {name: F.coalesce(f"_new_{name}", name) for name in columns}
    updates["redirected"] = any_true(F.isnotnull(f"_new_{name}") for name in columns)
    return joined.withColumns(updates).drop(*(f"_new_{name}" for name in columns))


def _with_row_states(requests: DataFrame) -> DataFrame:
    """Return pending requests with the deletion state of their ``keep_id`` and ``drop_id`` rows.

    The state consists of the request that deleted the row (``*_deleted``), the first pending
    request that would delete it (``*_threat``) and the number of such requests (``*_n_threats``).
    """
    request_id = F.col("request_id")
    is_pending = F.isnull("status")
    is_merged = F.col("status") == "merged"
    row_states = (
        requests.filter(is_pending | is_merged)
        .groupBy("drop_id")
        .agg(
            F.min(F.when(is_merged, request_id)),
            F.min(F.when(is_pending, request_id)),
            F.count_if(is_pending),
        )
    )
    annotated = pending_requests = requests.filter(is_pending)
    for side in ("keep", "drop"):
        side_states = row_states.toDF(
            f"{side}_id", f"{side}_deleted", f"{side}_threat", f"{side}_n_threats"
        )
        annotated = lookup_join(
            annotated, side_states, [f"{side}_id"], keys_like=pending_requests
        )
    return annotated


def _independent_status() -> Column:
    """Return a request's status, or null if it depends on another pending request."""
    request_id = F.col("request_id")
    return (
        F.when(F.least("keep_deleted", "drop_deleted") < request_id, "not_found")
        .when(F.least("keep_threat", "drop_threat") == request_id, "merged")
        .alias("status")
    )


def _resolve_dependency_chains(contested: DataFrame) -> DataFrame:
    """Resolve chains of requests that each depend on exactly one other request.

    Such a request merges if and only if its dependency fails, so outcomes alternate along the
    chain, starting from the root's status.
    """
    dependency = F.expr(
        "if(keep_n_threats = 1 AND drop_threat = request_id, keep_threat, NULL)"
    )
    requests = materialize(
        contested.select(*_REQUEST, _independent_status(), dependency.alias("hinge"))
    )
    pointers = requests.filter("status IS NULL AND hinge IS NOT NULL").select(
        "request_id", "hinge"
    )
    roots = requests.dropna(subset="status").selectExpr("request_id AS root", "status")
    inferred = lookup_join(
        resolve_roots(pointers), roots, ["root"], "inner"
    ).selectExpr(
        "node AS request_id",
        "if((status = 'merged') = (hops % 2 = 0), 'merged', 'not_found') AS inferred",
    )
    status = F.coalesce("status", "inferred").alias("status")
    return requests.join(inferred, "request_id", "left").select(*_REQUEST, status)


def _find_conflict_groups(requests: DataFrame, requests_per_task: int) -> DataFrame:
    """Return each pending request's conflict group (``tangle``) and split key (``cut_at``).

    The split key is the request ID in groups larger than ``requests_per_task``, otherwise null.
    """
    pending = materialize(_with_row_states(requests).select(*_REQUEST, "keep_threat"))
    # Sharing a keep_id creates no dependency unless an earlier request could delete that row.
    edges = pending.filter("keep_threat < request_id").select("keep_id", "drop_id")
    assignments = lookup_join(
        pending, connected_components(edges).toDF("drop_id", "tangle"), ["drop_id"]
    )
    assignments = materialize(
        assignments.withColumn("tangle", F.coalesce("tangle", "drop_id"))
    )
    oversized_groups = materialize(
        assignments.groupBy("tangle").count().filter(F.col("count") > requests_per_task)
    )
    split_key = F.when(F.isnotnull("count"), F.col("request_id")).alias("cut_at")
    return lookup_join(assignments, oversized_groups, ["tangle"]).select(
        "request_id", "tangle", split_key
    )


def _replay_ranges(contested: DataFrame, n_ranges: int) -> DataFrame:
    # Nested so it is serialized by value and executors do not need this package installed.
    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group = None
        range_start = None
        deleted = set()
        maybe_deleted = set()
        for batch in batches:
            statuses = []
            for request in zip(*batch.to_pydict().values()):
                (
                    request_id,
                    keep_id,
                    drop_id,
                    keep_pending_delete,
                    drop_pending_delete,
                    known_status,
                    group_id,
                ) = request
                if group_id != current_group:
                    current_group = group_id
                    range_start = request_id
                    deleted = set()
                    maybe_deleted = set()
                keep_state_known = (
                    keep_pending_delete >= range_start and keep_id not in maybe_deleted
                )
                drop_state_known = (
                    drop_pending_delete >= range_start and drop_id not in maybe_deleted
                )
                if (
                    known_status == "not_found"
                    or keep_id in deleted
                    or drop_id in deleted
                ):
                    statuses.append("not_found")
                    continue
                statuses.append(
                    "merged" if keep_state_known and drop_state_known else None
                )
                # If keep_id is known to exist, either this request or an earlier one deleted drop_id.
                (deleted if keep_state_known else maybe_deleted).add(drop_id)
            yield batch.select([0, 1, 2]).append_column(
                "status", pa.array(statuses, pa.string())
            )

    return (
        contested.repartitionByRange(n_ranges, "tangle", "cut_at")
        .sortWithinPartitions("tangle", "request_id")
        .select(
            *(F.col(name).cast("long") for name in _REQUEST),
            F.coalesce("keep_threat", "request_id").alias("keep_threat"),
            "drop_threat",
            _independent_status(),
            "tangle",
        )
        .mapInArrow(
            replay_partition,
            "request_id long, keep_id long, drop_id long, status string",
        )
    )

"""Tests for graph operators and merge replay against brute force on chains, cycles and stars."""

import itertools
import random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tablewash.jobs import merging
from tablewash.operators import graph, linking, merges
from tablewash.sources.catalog import SCHEMAS
from tests.support import (
    normalize_rows,
    create_dataframe,
    read_report,
    read_table,
    collect_sorted_rows,
    session_setting,
)


def replay_sequentially(requests, ids):
    active_ids, outcomes = set(ids), []
    for request_id, keep_id, drop_id in sorted(requests):
        if keep_id is None or drop_id is None:
            outcomes.append((request_id, "incomplete", None))
        elif {keep_id, drop_id} <= active_ids:
            active_ids.remove(drop_id)
            outcomes.append((request_id, "merged", drop_id))
        else:
            outcomes.append((request_id, "not_found", None))
    return outcomes, active_ids


def walk_to_root(parents, node):
    path = [node]
    while path[-1] in parents:
        if parents[path[-1]] in path:
            min_cycle_node = min(path[path.index(parents[path[-1]]) :])
            return min_cycle_node, path.index(min_cycle_node)
        path.append(parents[path[-1]])
    return path[-1], len(path) - 1


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.fixture(params=["10m", "-1"], ids=["small tables", "large tables"])
def either_size(spark, request):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", request.param):
        yield


def test_connected_components_on_long_paths_stars_and_random_edges(spark, either_size):
    rng = random.Random(3)
    edges = list(itertools.pairwise(rng.sample(range(300), 300)))
    edges += itertools.pairwise(range(1000, 1300))
    edges += [(2500, leaf) for leaf in range(2000, 2200)]
    edges += [(rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(250)]
    components = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    actual_df = graph.connected_components(
        create_dataframe(spark, "a bigint, b bigint", [*edges, (5, None)])
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (n, min(c)) for n, c in components.items() if n != min(c)
    )


def test_resolve_roots_on_long_chains_and_cycles_with_lower_id_tails(
    spark, either_size
):
    rng = random.Random(4)
    parents = dict(itertools.pairwise(rng.sample(range(1000, 1150), 150)))
    for start, length in ((2000, 2), (2100, 32), (2200, 37)):
        cycle = rng.sample(range(start, start + length), length)
        tail = range(-start, -start + 20)
        parents |= itertools.pairwise([*tail, *cycle, cycle[0]])
    parents |= {
        node: rng.choice([n for n in range(220) if n != node]) for node in range(200)
    }
    actual_df = graph.resolve_roots(
        create_dataframe(spark, "a bigint, b bigint", list(parents.items()))
    )
    expected = [(node, *walk_to_root(parents, node)) for node in parents]
    assert collect_sorted_rows(actual_df) == sorted(row for row in expected if row[2])


@pytest.mark.parametrize("requests_per_task", [60, 500_000])
def test_replay_matches_sequential_execution(spark, requests_per_task):
    rng = random.Random(5)
    pairs = list(itertools.pairwise(range(100, 250)))
    pairs += list(itertools.pairwise(range(300, 340)))[::-1]
    pairs += [(n, n + step) for n in range(400, 440) for step in (1, 2)]
    for _ in range(200):
        pair = tuple(rng.choice([None, -1, *range(80)]) for _ in "kd")
        pairs.insert(rng.randrange(len(pairs)), pair)
    requests = [
        (2**55 + 3 * n, *pair) for n, pair in enumerate([*pairs, (90, 90), (90, 91)])
    ]
    df = create_dataframe(
        spark, SCHEMAS["merge_requests"], rng.sample(requests, len(requests))
    )
    outcomes_df = merges.evaluate_merges_in_order(
        df, spark.range(500), "id", requests_per_task
    )
    expected, _ = replay_sequentially(requests, range(500))
    assert collect_sorted_rows(outcomes_df.select("request_id", "status")) == [
        row[:2] for row in expected
    ]


def test_independent_components_replay_in_parallel_in_one_pass(spark, monkeypatch):
    pairs = [
        (start + n, start + n + 1) for n in range(6) for start in range(0, 1000, 10)
    ]
    requests = [(request_id, *pair) for request_id, pair in enumerate(pairs)]
    replay_spy = Mock(wraps=merges._replay_ranges)
    monkeypatch.setattr(merges, "_replay_ranges", replay_spy)
    df = create_dataframe(spark, SCHEMAS["merge_requests"], requests)
    outcomes_df = merges.evaluate_merges_in_order(
        df, spark.range(1000), "id", requests_per_task=50
    )
    expected, _ = replay_sequentially(requests, range(1000))
    assert collect_sorted_rows(outcomes_df.select("request_id", "status")) == [
        row[:2] for row in expected
    ]
    assert replay_spy.call_count == 1
    partition_counts_df = (
        replay_spy(*replay_spy.call_args.args).groupBy(F.spark_partition_id()).count()
    )
    assert max(n for _, n in partition_counts_df.collect()) <= 60


def test_long_chains_converge_in_far_fewer_passes_than_ranges(spark, monkeypatch):
    pairs = [
        (start + n, start + n + 1) for n in range(400) for start in (0, 1000, 2000)
    ]
    pairs.insert(700, (2900, 1300))
    pairs += [(399, 2901), (2902, 2901), (2901, 2903), (398, 398)]
    requests = [(request_id, *pair) for request_id, pair in enumerate(pairs)]
    replay_spy = Mock(wraps=merges._replay_ranges)
    monkeypatch.setattr(merges, "_replay_ranges", replay_spy)
    df = create_dataframe(spark, SCHEMAS["merge_requests"], requests)
    outcomes_df = merges.evaluate_merges_in_order(
        df, spark.range(3000), "id", requests_per_task=30
    )
    expected, _ = replay_sequentially(requests, range(3000))
    assert collect_sorted_rows(outcomes_df.select("request_id", "status")) == [
        row[:2] for row in expected
    ]
    assert replay_spy.call_count < 15


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_replay_job_reports_outcomes_and_writes_surviving_records(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    requests = [tuple(row.values()) for row in read_table(data_dir, "merge_requests")]
    contacts = read_table(data_dir, "contacts")
    outcomes, active_ids = replay_sequentially(
        requests, [row["id"] for row in contacts]
    )
    assert (
        collect_sorted_rows(
            merging.replay_merge_requests(spark, data_dir, str(tmp_path))
        )
        == outcomes
    )
    written = read_table(tmp_path / "replay_merge_requests", "contacts")
    surviving_rows = [row.values() for row in contacts if row["id"] in active_ids]
    assert normalize_rows(row.values() for row in written) == normalize_rows(
        surviving_rows
    )
    n_merged = read_report(tmp_path, "replay_merge_requests")["requests"]["merged"]
    assert n_merged == len(contacts) - len(active_ids)


def test_batch_merge_never_deletes_target_of_applied_merge(spark):
    cases = {
        (1, 1): "self_merge",
        (2, 3): "keeper_dropped",
        (3, 2): "keeper_dropped",
        (4, 5): "merged",
        (5, 6): "keeper_dropped",
        (99, 4): "not_found",
        (None, 7): "incomplete",
    }
    requests = create_dataframe(
        spark, SCHEMAS["merge_requests"], [(n, *p) for n, p in enumerate(cases)]
    )
    outcomes_df = merges.evaluate_merges_in_batch(requests, spark.range(8), "id")
    assert {
        (row.keep_id, row.drop_id): row.status for row in outcomes_df.collect()
    } == cases
    assert merges.drop_merged(spark.range(8), "id", outcomes_df).count() == 7


def test_one_edit_pairs_match_all_pairs_comparison(spark):
    texts = ["".join(t) for n in range(5) for t in itertools.product("ab🌿", repeat=n)]
    long_text = "".join(random.Random(6).choices("abc", k=3600))
    for pos in (0, 37, 1199, 1200, 1201, 2400, 3599):
        texts += [
            long_text[:pos] + replacement + long_text[pos + 1 :]
            for replacement in ("", "é", "é" + long_text[pos])
        ]
    texts = list(dict.fromkeys([*texts, long_text]))
    df = create_dataframe(
        spark, "id bigint, text string", list(enumerate([*texts, *texts[:9], None]))
    )
    expected = [
        (i, j, a, b)
        for (i, a), (j, b) in itertools.combinations(enumerate(texts), 2)
        if one_edit_apart(a, b)
    ]
    assert (
        collect_sorted_rows(linking.find_one_edit_pairs(df, "id", F.col("text")))
        == expected
    )

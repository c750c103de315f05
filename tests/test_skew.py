"""Results stay correct and partitions stay balanced when one key holds a third of the rows."""

import itertools
import random
import statistics
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewash.operators import foreign_keys, history
from tablewash.operators.skew import find_hot_keys, is_broadcastable, lookup_join
from tablewash.operators.statistics import (
    GROUP_SIZE,
    _refine_buckets,
    count_values,
    exact_medians,
    values_at_ranks,
)
from tablewash.sources.scratch import IterationState
from tests.support import (
    create_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    session_setting,
)

N_ROWS = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """A third of the rows have key 7, a third have a null key, and the rest are evenly spread."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 2000 END AS key"
    value_expr = "if(id % 9001 < 3 OR id % 30 = 1, id, NULL) AS value"
    return spark.range(N_ROWS, numPartitions=16).selectExpr("id", key_expr, value_expr)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.range(1000).selectExpr("int(nullif(id, 0)) AS key", "id AS label")


def assert_dataframes_equal(actual, expected):
    assert actual.columns == expected.columns
    assert actual.exceptAll(expected).union(expected.exceptAll(actual)).isEmpty()


def get_max_partition_rows(spark, df):
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_find_hot_keys_returns_only_frequent_keys(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert collect_sorted_rows(
        skewed.filter(hot_keys.contain("key")).select("key").distinct()
    ) == [(None,), (7,)]
    assert find_hot_keys(skewed, ["id"]) is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_lookup_join_matches_plain_join(
    skewed, labels, no_broadcast, how, null_safe
):
    join_condition = (
        skewed.key.eqNullSafe(labels.key) if null_safe else skewed.key == labels.key
    )
    salted = lookup_join(skewed, labels, ["key"], how, null_safe)
    assert "_salt" in get_physical_plan(salted)
    assert_dataframes_equal(
        salted, skewed.join(labels, join_condition, how).drop(labels.key)
    )


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["distinct rows", "exact copies"]
)
def test_hot_key_is_split_across_partitions(
    spark, skewed, labels, no_broadcast, columns
):
    df = skewed.select(columns)
    assert get_max_partition_rows(spark, df.join(labels, "key", "left")) >= N_ROWS / 3
    assert get_max_partition_rows(spark, lookup_join(df, labels, ["key"])) < N_ROWS / 4


def test_only_small_tables_are_broadcast(spark, skewed, labels):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(skewed, labels, ["key"])
    )
    assert not is_broadcastable(spark.range(10**9))
    assert not is_broadcastable(
        labels.selectExpr("explode(sequence(label, label + 1000000))")
    )
    assert not is_broadcastable(skewed.join(skewed.select("key"), "key"))


def test_semi_join_prefilters_large_right_side_when_left_has_few_keys(spark, skewed):
    right = spark.range(500_000).selectExpr("id AS key", "-id AS label")
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1m"):
        joined = lookup_join(skewed, right, ["key"])
        assert "LeftSemi" in get_physical_plan(joined)
        assert_dataframes_equal(joined, skewed.withColumn("label", -F.col("key")))


def test_remove_orphans_avoids_shuffle_with_large_parent_table(spark, skewed):
    parents = spark.range(10, 200_000)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "100k"):
        assert not is_broadcastable(parents)
        valid_children = foreign_keys.remove_orphans(skewed, "key", parents, "id")
        assert "hashpartitioning" not in get_physical_plan(valid_children)
        assert_dataframes_equal(valid_children, skewed.filter("key >= 10"))


@pytest.mark.parametrize("threshold", ["10m", "100k"])
def test_counting_orphans_never_shuffles_child_rows(spark, skewed, threshold):
    parents = spark.range(10, 200_000)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        valid_children = foreign_keys.remove_orphans(skewed, "key", parents, "id")
        plan_nodes = get_physical_plan(
            foreign_keys.count_orphans(valid_children, "key", parents, "id")
        ).splitlines()
    shuffle_inputs = [
        input_node
        for node, input_node in itertools.pairwise(plan_nodes)
        if "hashpartitioning" in node
    ]
    assert not shuffle_inputs or "partial_count" in shuffle_inputs[0]


def test_previous_value_propagates_across_hot_key_blocks(skewed, no_broadcast):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual = history.with_previous(skewed, ["key"], ["id"], {"previous": "value"})
    assert "_block" in get_physical_plan(actual)
    assert_dataframes_equal(
        actual,
        skewed.withColumn("previous", F.last("value", True).over(preceding_window)),
    )


def test_medians_are_exact(spark):
    rng = random.Random(8)
    groups = {
        None: [rng.gauss(0, 1000) for _ in range(2001)],
        "narrow": [1e9 + rng.random() for _ in range(500)],
        "repeats": [float(rng.randrange(-2, 3)) for _ in range(400)],
        "far apart": [-1e300, 1e300],
        "zeros": [0.0, -0.0, 1e-300],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    actual = exact_medians(
        create_dataframe(spark, "g string, v double", rows), ["g"], "v"
    ).collect()
    assert dict(actual) == {
        group: statistics.median(values) for group, values in groups.items()
    }


def test_ranks_are_exact_when_oversized_buckets_are_refined(spark, no_broadcast):
    rng = random.Random(9)
    values = sorted(
        1e9 + rng.random() * width for width in (1e4, 1, 1e-4, 0) for _ in range(300)
    )
    df = create_dataframe(
        spark, "g string, v double", [(None, value) for value in values]
    )
    ranks = {f"tenth_{i}": F.col(GROUP_SIZE) * i / 10 for i in range(1, 11)}
    actual = values_at_ranks(
        count_values(df, ["g"], "v"), ["g"], "v", ranks, values_per_task=5
    )
    assert collect_sorted_rows(actual) == [(None, *values[119::120])]


def test_dense_bucket_is_split_across_partitions(spark, no_broadcast):
    columns = ["'g' AS g", "1e9 + id / 1e3 AS v", "1L AS count", "0 AS _below"]
    counts = spark.range(N_ROWS, numPartitions=16).selectExpr(
        *columns, f"{N_ROWS} AS {GROUP_SIZE}"
    )
    candidates = _refine_buckets(counts, ["g"], "v", {"first": F.lit(1)}, F.log2("v"))
    assert (
        candidates.count() == N_ROWS
        and get_max_partition_rows(spark, candidates) < N_ROWS / 3
    )


def test_iteration_state_deletes_previous_output_and_limits_file_count(spark):
    state = IterationState()
    first, _ = state.save(spark.range(5), F.lit(True))
    (first_dir,) = {
        Path(file.removeprefix("file://")).parent for file in first.inputFiles()
    }
    with session_setting(spark, "spark.sql.shuffle.partitions", "500"):
        second, n_even = state.save(
            spark.range(1000, numPartitions=500), F.expr("id % 2 = 0")
        )
    assert n_even == 500 and not first_dir.exists()
    assert len(second.inputFiles()) <= spark.sparkContext.defaultParallelism

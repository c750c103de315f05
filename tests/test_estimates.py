"""Tests that approximate results stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewash.jobs import profiles, sketches
from tablewash.operators import estimates
from tests.support import read_table, collect_sorted_rows, session_setting


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def values(input_dir, table, column):
    return [
        row[column] for row in read_table(input_dir, table) if row[column] is not None
    ]


def test_distinct_counts(spark, folder):
    rows = sketches.approx_distinct_profile(spark, folder).collect()
    assert len(rows) == 8
    for table, column, n_values, estimate, duplicate_ratio in rows:
        column_values = values(folder, table, column)
        assert estimate <= n_values == len(column_values)
        assert estimate == pytest.approx(len(set(column_values)), rel=0.03)
        assert duplicate_ratio == pytest.approx(
            1 - estimate / n_values if column_values else 0
        )


def test_percentiles(spark, folder):
    rows = sketches.approx_quantile_profile(spark, folder).collect()
    assert len(rows) == 30
    column_keys = {row[:2] for row in rows}
    values_by_column = {
        key: sorted(filter(math.isfinite, values(folder, *key))) for key in column_keys
    }
    for table, column, percentile, n_values, value in rows:
        column_values = values_by_column[table, column]
        assert n_values == len(column_values)
        if not column_values:
            assert value is None
            continue
        assert value in column_values
        assert (
            bisect_left(column_values, value)
            <= (percentile / 100 + 0.001) * n_values + 1
        )
        assert (
            bisect_right(column_values, value)
            >= (percentile / 100 - 0.001) * n_values - 1
        )


def test_frequent_values(spark, folder):
    rows = sketches.approx_frequent_values(spark, folder).collect()
    for column in ("name", "email", "join_date", "phone"):
        column_values = values(folder, "contacts", column)
        counts, n = Counter(
            map(str.lower, column_values) if column == "email" else column_values
        ), len(column_values)
        reported = {row.value: row for row in rows if row.column_name == column}
        assert reported.keys() >= {
            value for value, count in counts.items() if count >= 0.002 * n
        }
        for value, row in reported.items():
            assert row.n_values == n
            assert counts[value] >= 0.0015 * n
            assert abs(row.approx_count - counts[value]) <= 0.0005 * n


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 500 = 0 THEN '' WHEN id % 700 = 1 THEN 'rare' ELSE string(id) END AS v"
    df = spark.range(700_000, numPartitions=7).selectExpr(
        value_expr, "string(NULL) AS nothing"
    )
    (row,) = estimates.approx_frequent_values(df, ["v", "nothing"]).collect()
    assert row.value == "" and abs(row.approx_count - 1400) <= 350


@pytest.mark.parametrize(
    "estimate", [estimates.approx_distinct, estimates.approx_frequent_values]
)
def test_sketches_merge_across_empty_partitions(spark, estimate):
    df = spark.range(3, numPartitions=5).selectExpr("'same' AS v")
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        assert [row.n_values for row in estimate(df, ["v"]).collect()] == [3]


def test_orphan_screen_reports_exact_row_counts(spark, folder):
    customer_ids = set(values(folder, "shop_customers", "id"))
    foreign_keys = values(folder, "shop_orders", "customer_id")
    expected_counts = Counter(key for key in foreign_keys if key not in customer_ids)
    actual_counts = dict(sketches.approx_orphan_screen(spark, folder).collect())
    assert actual_counts.items() <= expected_counts.items()
    assert len(actual_counts) >= len(expected_counts) - 1


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_orphan_screen_has_high_recall_and_no_false_positives(spark, threshold):
    child_df = spark.range(200_000)
    parent_df = spark.range(0, 200_000, 2).selectExpr("int(id) AS p")
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        orphans_df = estimates.approx_orphan_keys(child_df, "id", parent_df, "p")
        n_found, n_false_positives = orphans_df.agg(
            F.count("*"), F.count_if(F.col("id") % 2 == 0)
        ).first()
    assert n_false_positives == 0 and n_found >= 99_970


def test_sampled_conformity(spark, folder):
    exact = profiles.profile_formats(spark, folder).first()
    rows = collect_sorted_rows(sketches.estimate_conformity_by_sample(spark, folder))
    assert [row[0] for row in rows] == ["join_date", "phone"]
    for (_, n_sample, estimate, margin), score in zip(
        rows, (exact.date_score, exact.phone_score)
    ):
        assert abs(n_sample - exact.n_rows / 10) <= 1.5 * math.sqrt(exact.n_rows) + 1
        if n_sample:
            assert (
                abs(estimate - score)
                <= margin
                == pytest.approx(2 / math.sqrt(n_sample))
            )
        else:
            assert estimate is None and margin is None


def test_sampling_is_independent_of_row_order(spark):
    df = spark.range(5000)
    defects = {"id": F.col("id") % 3 == 0}
    shuffled_df = df.repartition(5).sortWithinPartitions(F.desc("id"))
    first, second = (
        estimates.estimate_conformity(input_df, "id", defects)
        for input_df in (df, shuffled_df)
    )
    assert first.collect() == second.collect()

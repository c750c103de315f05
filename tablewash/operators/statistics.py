"""Exact per-group statistics that never collect a group's rows in a single task.

Spark's ``percentile`` and ``mode`` hold all of a group's distinct values in one in-memory map.
This module pre-aggregates value counts, so a large group is distributed across tasks by value.
"""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.missing import finite_or_null, missing_to_null
from tablewash.operators.skew import (
    is_broadcastable,
    lookup_join,
    materialize_unless_small,
)
from tablewash.operators.totals import any_true, alias_columns, union_all
from tablewash.schema import require_columns, require_numeric
from tablewash.sources.scratch import IterationState, materialize

StatisticKind = Literal["median", "mean", "mode"]

GROUP_SIZE = "_group_size"

_BUCKETS_PER_UNIT = 512
_SCOPE_COLUMNS = ["_overall", "_group"]


class GroupStatistic(NamedTuple):
    """A statistic of ``column``, grouped by the ``group`` column."""

    kind: StatisticKind
    column: str
    group: str


def count_values(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count`` of each non-null value in each group."""
    return df.filter(F.isnotnull(value_col)).groupBy(*group_cols, value_col).count()


def values_at_ranks(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Column],
    values_per_task: int = 100_000,
) -> DataFrame:
    """Return each group's values at the given 1-based ranks, using each value's ``count``.

    Ranks are expressions over the ``GROUP_SIZE`` column. Values are assigned to log-scale buckets
    0.14% wide. Cumulative counts locate the bucket containing each rank, and only those buckets are
    sorted. Buckets with more than ``values_per_task`` values are iteratively subdivided first.
    """
    value = F.col(value_col)
    low = F.col("_low")
    high = F.col("_high")
    signed_log = F.signum(value) * F.log2(1 + F.abs(value))
    initial_df = materialize_unless_small(counts_df).withColumns(
        {"_below": F.lit(0), GROUP_SIZE: F.lit(None).cast("long")}
    )
    candidates_df = _refine_buckets(
        initial_df, group_cols, value_col, ranks, signed_log
    )
    state = IterationState()
    may_need_split = not is_broadcastable(initial_df)
    while may_need_split:
        is_oversized = (F.col("_n_values") > values_per_task) & (low < high)
        candidates_df, n_oversized = state.save(candidates_df, is_oversized)
        if not n_oversized:
            break
        relative_position = F.when(low < high, (value - low) / (high - low))
        candidates_df = _refine_buckets(
            candidates_df, group_cols, value_col, ranks, relative_position
        )

    bucket_window = Window.partitionBy(*group_cols, "_below").orderBy(value_col)
    ranked_df = candidates_df.withColumn(
        "_rank", F.col("_below") + F.sum("count").over(bucket_window)
    )
    aggregates = {
        name: F.min(F.when(F.col("_rank") >= rank, value))
        for name, rank in ranks.items()
    }
    return ranked_df.groupBy(*group_cols).agg(*alias_columns(aggregates))


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's exact ``median``, averaging the two middle values for an even count."""
    group_size = F.col(GROUP_SIZE)
    middle_ranks = {
        "lower": F.ceil(group_size / 2),
        "upper": F.floor(group_size / 2) + 1,
    }
    median = F.col("lower") / 2 + F.col("upper") / 2
    middle_values_df = values_at_ranks(
        count_values(df, group_cols, value_col), group_cols, value_col, middle_ranks
    )
    return middle_values_df.select(*group_cols, median.alias("median"))


def with_group_statistics(
    df: DataFrame, statistics: Mapping[str, GroupStatistic]
) -> DataFrame:
    """Add a column for each named statistic, computed over the row's group.

    Null keys form their own group. Missing and infinite values are ignored, and a group with no
    remaining values falls back to the overall statistic. Mode ties resolve to the smallest value.
    """
    stats_by_kind: dict[str, dict[str, GroupStatistic]] = {}
    names_by_group: dict[str, list[str]] = {}
    for name, statistic in statistics.items():
        require_columns(df, statistic.column, statistic.group)
        if statistic.kind not in _STATISTIC_FUNCTIONS:
            raise ValueError(
                f"unknown statistic {statistic.kind!r}; use {', '.join(_STATISTIC_FUNCTIONS)}"
            )
        stats_by_kind.setdefault(statistic.kind, {})[name] = statistic
        names_by_group.setdefault(statistic.group, []).append(name)

    stats_df = materialize(
        union_all(
            _STATISTIC_FUNCTIONS[kind](df, kind_stats)
            for kind, kind_stats in stats_by_kind.items()
        )
        .groupBy(*_SCOPE_COLUMNS)
        .agg(*(F.max(name).alias(name) for name in statistics))
    )
    joined_df = df
    for group_col, names in names_by_group.items():
        join_key = {"_group": F.col(group_col).cast("string")}
        group_stats_df = stats_df.filter("NOT _overall").select("_group", *names)
        keyed_df = joined_df.withColumns(join_key)
        key_source_df = df.withColumns(join_key)
        joined_df = lookup_join(
            keyed_df,
            group_stats_df,
            ["_group"],
            null_safe=True,
            keys_like=key_source_df,
        )
    overall_stats = stats_df.filter("_overall").select(F.struct(*statistics)).scalar()
    return joined_df.withColumn("_overall", overall_stats).select(
        *df.columns,
        *(F.coalesce(name, f"_overall.{name}").alias(name) for name in statistics),
    )


def _refine_buckets(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Column],
    scaled_value: Column,
) -> DataFrame:
    """Split each bucket by ``scaled_value`` and keep the sub-buckets containing a requested rank.

    ``scaled_value`` must increase monotonically with the value. A bucket is identified by
    ``_below``, the cumulative count of the group's preceding values.
    """
    bucket_cols = {
        "_start": F.col("_below"),
        "_part": F.rint(scaled_value * _BUCKETS_PER_UNIT),
    }
    counts_df = counts_df.select(
        *group_cols, *alias_columns(bucket_cols), GROUP_SIZE, value_col, "count"
    )
    bucket_window = Window.partitionBy(*group_cols, "_start")
    n = F.col("_n")
    offset = F.col("_below")
    target_buckets_df = (
        counts_df.groupBy(*group_cols, *bucket_cols, GROUP_SIZE)
        .agg(
            F.sum("count").alias("_n"),
            F.count("*").alias("_n_values"),
            F.min(value_col).alias("_low"),
            F.max(value_col).alias("_high"),
        )
        .withColumn(
            "_below",
            F.col("_start") + F.sum(n).over(bucket_window.orderBy("_part")) - n,
        )
        .withColumn(GROUP_SIZE, F.coalesce(GROUP_SIZE, F.sum(n).over(bucket_window)))
        .filter(
            any_true(rank.between(offset + 1, offset + n) for rank in ranks.values())
        )
    )
    join_keys = [*group_cols, *bucket_cols]
    return lookup_join(
        counts_df.drop(GROUP_SIZE),
        materialize_unless_small(target_buckets_df),
        join_keys,
        "inner",
        null_safe=True,
    )


def _expand_scopes(df: DataFrame) -> DataFrame:
    """Emit each row twice: once for its ``_group`` and once for the ``_overall`` statistic."""
    exploded_df = df.withColumn("_overall", F.explode(F.lit([False, True])))
    return exploded_df.withColumn("_group", F.when(~F.col("_overall"), F.col("_group")))


def _unpivot_numeric_values(
    df: DataFrame, statistics: Mapping[str, GroupStatistic]
) -> DataFrame:
    cells = []
    for name, (_, column, group_col) in statistics.items():
        require_numeric(df, column)
        cell = F.struct(F.lit(name), F.col(group_col), finite_or_null(F.col(column)))
        cells.append(cell.cast("struct<_name: string, _group: string, _value: double>"))
    return _expand_scopes(df.select(F.inline(F.array(*cells))))


def _pivot_results(
    results_df: DataFrame, result_col: str, names: Sequence[str]
) -> DataFrame:
    columns = {
        name: F.when(F.col("_name") == name, F.col(result_col)) for name in names
    }
    return results_df.select(*_SCOPE_COLUMNS, *alias_columns(columns))


def _compute_medians(
    df: DataFrame, statistics: Mapping[str, GroupStatistic]
) -> DataFrame:
    medians_df = exact_medians(
        _unpivot_numeric_values(df, statistics), [*_SCOPE_COLUMNS, "_name"], "_value"
    )
    return _pivot_results(medians_df, "median", list(statistics))


def _compute_means(
    df: DataFrame, statistics: Mapping[str, GroupStatistic]
) -> DataFrame:
    means_df = (
        _unpivot_numeric_values(df, statistics)
        .groupBy(*_SCOPE_COLUMNS, "_name")
        .agg(F.avg("_value").alias("mean"))
    )
    return _pivot_results(means_df, "mean", list(statistics))


def _compute_modes(
    df: DataFrame, statistics: Mapping[str, GroupStatistic]
) -> DataFrame:
    mode_dfs = []
    for name, (_, column, group_col) in statistics.items():
        values_df = df.select(
            F.col(group_col).cast("string"), missing_to_null(df, column)
        ).toDF("_group", "_value")
        counts_df = count_values(_expand_scopes(values_df), _SCOPE_COLUMNS, "_value")
        most_frequent = F.min_by("_value", F.struct(-F.col("count"), "_value"))
        mode_dfs.append(
            counts_df.groupBy(*_SCOPE_COLUMNS).agg(most_frequent.alias(name))
        )
    return union_all(mode_dfs)


_STATISTIC_FUNCTIONS = {
    "median": _compute_medians,
    "mean": _compute_means,
    "mode": _compute_modes,
}

"""Helpers for table-level aggregates and small summary DataFrames."""

import json
import operator
from collections.abc import Hashable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

Counts = dict[str, int]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def conditional_counts(conditions: Mapping[str, Column]) -> list[Column]:
    """Build one named aggregate per condition that counts the matching rows."""
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))


def any_true(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum((condition.cast("int") for condition in conditions), F.lit(0))


def map_column_values(column: Column | str, mapping: Mapping[Any, Any]) -> Column:
    """Look up the column's value in ``mapping``, returning null for unmapped values."""
    value = F.col(column) if isinstance(column, str) else column
    return F.coalesce(
        *(F.when(value == key, mapped_value) for key, mapped_value in mapping.items()),
        F.lit(None)
    )


def share(numerator: Column, denominator: Column, default: float = 1.0) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(default))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[Any, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with each one's key in ``dfs``."""
    return union_all(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def combine_single_rows(dfs: Iterable[DataFrame]) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row, without a join."""
    union_df = union_all(dfs)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def watch(df: DataFrame, **conditions: Column) -> tuple[DataFrame, Observation]:
    """Attach an Observation that counts ``n_rows`` and each condition's matches during a write.

    Call this after the last shuffle: only there does Spark avoid double-counting retried tasks.
    """
    observation = Observation()
    return (
        df.observe(
            observation, *conditional_counts({"n_rows": F.lit(True), **conditions})
        ),
        observation,
    )


def collect_counts(
    probes: Sequence[tuple[Hashable, DataFrame]],
) -> dict[Hashable, Counts]:
    """Collect labelled single-row aggregates in one query, merging counts that share a label."""
    if not probes:
        return {}
    rows = union_all(
        counts_df.select(
            F.lit(index).alias("index"), F.to_json(F.struct("*")).alias("counts")
        )
        for index, (_, counts_df) in enumerate(probes)
    ).collect()
    counts_by_label: dict[Hashable, Counts] = {label: {} for label, _ in probes}
    for index, counts_json in sorted(rows):
        counts_by_label[probes[index][0]].update(json.loads(counts_json))
    return counts_by_label


def literal_rows(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Build a small single-partition DataFrame without the Python task ``createDataFrame`` needs."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    parsed_rows = F.from_json(F.lit(json.dumps(list(rows))), ArrayType(row_type))
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(parsed_rows))
        .filter(F.lit(bool(rows)))
    )

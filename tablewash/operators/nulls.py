"""Find, impute and drop missing values."""

import math
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.missing import is_missing
from tablewash.operators.statistics import (
    GroupStatistic,
    StatisticKind,
    with_group_statistics,
)
from tablewash.operators.totals import count_true
from tablewash.schema import column_family, column_type, require_columns

_NUMERIC_TYPES = (int, float, Decimal)
_OTHER_FILL_TYPES = {"str": str, "boolean": bool, "date": date, "timestamp": datetime}


def fill_nulls(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Fill missing values with a constant for each column.

    ``fillna`` skips columns of a different type and truncates 1.5 to 1; here both raise an error.
    """
    return df.withColumns(
        {
            name: _fill_expr(df, name, _typed_literal(df, name, value))
            for name, value in values.items()
        }
    )


def default_for(df: DataFrame, column: str, defaults: Mapping[str, Any]) -> Any:
    """Return the column's configured default, falling back to zero."""
    return defaults.get(column, "0" if column_family(df, column) == "str" else 0)


def fill_defaults(
    df: DataFrame, columns: Sequence[str], defaults: Mapping[str, Any]
) -> DataFrame:
    """Fill missing values in ``columns`` with their defaults."""
    return fill_nulls(df, {name: default_for(df, name, defaults) for name in columns})


def fill_by_group(
    df: DataFrame,
    group_col: str,
    statistics: Mapping[str, StatisticKind],
    defaults: Mapping[str, Any],
) -> DataFrame:
    """Impute missing values with the ``median``, ``mean`` or ``mode`` of the row's group.

    Groups with no values fall back to the table-wide statistic, then to the column's default.
    """
    group_stats, fill_exprs = {}, {}
    for name, kind in statistics.items():
        group_stats[f"_typical_{name}"] = GroupStatistic(kind, name, group_col)
        default = _typed_literal(df, name, default_for(df, name, defaults))
        fill_exprs[name] = _fill_expr(df, name, F.coalesce(f"_typical_{name}", default))
    return (
        with_group_statistics(df, group_stats)
        .withColumns(fill_exprs)
        .select(df.columns)
    )


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a missing value in any of ``columns``."""
    for name in columns:
        df = df.filter(~is_missing(df, name))
    return df


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a missing value in any column."""
    return drop_nulls(df, *df.columns)


def find_null_cells(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return one row of ``key`` and ``column_name`` per missing value in ``columns``."""
    require_columns(df, key)
    missing_cols = F.array(*(F.when(is_missing(df, name), name) for name in columns))
    return df.select(key, F.explode(missing_cols).alias("column_name")).dropna(
        subset="column_name"
    )


def rollup_completeness(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count missing values in ``columns`` at each level of ``group_cols`` and for the whole table.

    ``level`` is the row's innermost grouping column, or ``all`` for the grand total. It
    distinguishes a subtotal from a group whose key is null.
    """
    require_columns(df, *group_cols)
    n_missing = count_true(is_missing(df, name) for name in columns)
    group_counts = df.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        F.sum(n_missing).alias("n_missing"),
        F.count_if(n_missing == 0).alias("n_complete"),
    )
    count_cols = ["n_rows", "n_missing", "n_complete"]
    levels = [F.when(F.grouping(name) == 0, name) for name in reversed(group_cols)]
    completeness = 1 - F.col("n_missing") / (len(columns) * F.col("n_rows"))
    return (
        group_counts.rollup(*group_cols)
        .agg(
            F.coalesce(*levels, F.lit("all")).alias("level"),
            *(F.sum(c).alias(c) for c in count_cols),
        )
        .select("level", *group_cols, *count_cols, completeness.alias("completeness"))
    )


def _fill_expr(df: DataFrame, column: str, fill_value: Column) -> Column:
    """Build a fill expression that references the column only once.

    Otherwise, a downstream filter expression would double in size with every fill.
    """
    filled = F.coalesce(column, fill_value)
    return (
        F.nanvl(filled, fill_value) if column_family(df, column) == "float" else filled
    )


def _typed_literal(df: DataFrame, column: str, value: Any) -> Column:
    family = column_family(df, column)
    if family == "int":
        is_compatible = (
            type(value) in _NUMERIC_TYPES and abs(value) < 2**63 and value % 1 == 0
        )
    elif family in ("float", "decimal"):
        is_compatible = type(value) in _NUMERIC_TYPES and not math.isnan(value)
    else:
        is_compatible = type(value) is _OTHER_FILL_TYPES.get(family)
    if not is_compatible:
        raise ValueError(f"cannot fill the {family} column {column!r} with {value!r}")
    return F.lit(value).cast(column_type(df, column))

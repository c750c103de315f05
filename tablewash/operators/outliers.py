"""Detect and replace outliers using range rules or the interquartile range (IQR)."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.numbers import as_double
from tablewash.operators.skew import lookup_join, materialize_unless_small
from tablewash.operators.statistics import (
    GROUP_SIZE,
    GroupStatistic,
    count_values,
    values_at_ranks,
    with_group_statistics,
)
from tablewash.operators.totals import any_true
from tablewash.schema import require_columns, require_numeric
from tablewash.sources.scratch import materialize


class Range(NamedTuple):
    """Inclusive lower and upper bounds for a column's values."""

    low: float = float("-inf")
    high: float = float("inf")

    def excludes(self, value: Column) -> Column:
        """Return true for a number outside the range; null and NaN return false."""
        return (
            value.isNotNull()
            & ~F.isnan(value)
            & ((value < self.low) | (value > self.high))
        )


def flag_outliers(
    df: DataFrame,
    key: str,
    ranges: Mapping[str, Range],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row of ``key``, ``column_name`` and ``value`` per out-of-range value."""
    columns = list(ranges if columns is None else columns)
    require_columns(df, key, *columns)
    for name in columns:
        if name not in ranges:
            raise ValueError(f"column {name!r} has no range rule")
    require_numeric(df, *columns)
    violations = {name: ranges[name].excludes(F.col(name)) for name in columns}
    cell_type = "struct<column_name: string, value: double>"
    cells = [
        F.when(violations[name], F.struct(F.lit(name), name).cast(cell_type))
        for name in columns
    ]
    flagged_df = df.filter(any_true(violations.values()))
    return flagged_df.select(key, F.inline(F.array(*cells))).dropna(
        subset="column_name"
    )


def replace_outliers_with_median(
    df: DataFrame, ranges: Mapping[str, Range], group_by_column: Mapping[str, str]
) -> DataFrame:
    """Replace each outlier with the median of the column's in-range values in the same group.

    Groups with no in-range values fall back to the overall median. ``<column>_fixed`` flags the
    replaced values.
    """
    added_cols, medians, replacements = {}, {}, {}
    for name, valid_range in ranges.items():
        value = as_double(df, name)
        is_outlier = valid_range.excludes(value)
        added_cols |= {
            f"{name}_fixed": is_outlier,
            f"_sound_{name}": F.when(~is_outlier, value),
        }
        medians[f"_median_{name}"] = GroupStatistic(
            "median", f"_sound_{name}", group_by_column[name]
        )
        replacements[name] = F.when(is_outlier, F.col(f"_median_{name}")).otherwise(
            value
        )
    imputed_df = with_group_statistics(df.withColumns(added_cols), medians).withColumns(
        replacements
    )
    return imputed_df.select(*df.columns, *(f"{name}_fixed" for name in ranges))


def flag_iqr_outliers(
    df: DataFrame,
    column: str,
    group_col: str,
    parse: Callable[[Column], Column] = lambda value: value,
    iqr_multiplier: int = 3,
) -> DataFrame:
    """Return rows more than ``iqr_multiplier`` IQRs below their group's Q1 or above its Q3.

    ``parse`` converts the column to ``amount``, which is added along with ``q1`` and ``q3``.
    Duplicate rows count once, and groups with a zero IQR are skipped. Each distinct value in a
    group is parsed and evaluated once, and only the outliers are joined back to the input.
    """
    require_columns(df, column, group_col)
    counts_df = count_values(
        df.dropna(subset=group_col).distinct(), [group_col], column
    )
    counts_df = materialize(
        counts_df.withColumn("amount", parse(F.col(column)))
    ).dropna(subset="amount")
    group_size = F.col(GROUP_SIZE)
    ranks = {"q1": F.ceil(group_size / 4), "q3": F.ceil(3 * group_size / 4)}
    quartiles_df = values_at_ranks(counts_df, [group_col], "amount", ranks).filter(
        "q1 < q3"
    )

    def is_outside_fences(numeric_type: str) -> Column:
        amount, q1, q3 = (
            F.col(name).try_cast(numeric_type) for name in ("amount", "q1", "q3")
        )
        return F.greatest(q1 - amount, amount - q3) > iqr_multiplier * (q3 - q1)

    # Prefer decimals: floating-point rounding could misclassify an amount exactly on an IQR fence.
    is_outlier = F.coalesce(
        is_outside_fences("decimal(33,15)"), is_outside_fences("double")
    )
    outliers_df = (
        lookup_join(
            counts_df, materialize_unless_small(quartiles_df), [group_col], "inner"
        )
        .filter(is_outlier)
        .drop("count")
    )
    return lookup_join(
        df, materialize_unless_small(outliers_df), [group_col, column], "inner"
    ).distinct()

"""Apply a table of manual corrections to individual numeric cells.

Fixes have the columns ``fix_id`` (increasing in submission order), ``row_id``, ``column_name`` and
``new_value``. A fix overwrites its target cell whether or not it is an outlier, and a null
``new_value`` sets the cell to null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.missing import missing_to_null
from tablewash.functions.numbers import as_double, truncate
from tablewash.operators.foreign_keys import mark_orphans
from tablewash.operators.history import with_previous
from tablewash.operators.outliers import Range
from tablewash.operators.skew import lookup_join
from tablewash.operators.totals import map_column_values, alias_columns
from tablewash.schema import column_family, require_columns, require_numeric


def get_latest_fixes(fixes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Pivot the latest fixes to one row per ``key``, as ``<column>_fix_id`` and ``<column>_fix``."""
    aggregates = {}
    for name in columns:
        fix_id = F.when(F.col("column_name") == name, F.col("fix_id"))
        aggregates[f"{name}_fix_id"] = F.max(fix_id)
        aggregates[f"{name}_fix"] = F.max_by(
            missing_to_null(fixes, "new_value"), fix_id
        )
    applicable_fixes = fixes.filter(
        F.col("column_name").isin(*columns) & F.isnotnull("row_id")
    )
    return applicable_fixes.groupBy(F.col("row_id").alias(key)).agg(
        *alias_columns(aggregates)
    )


def fix_outliers(
    df: DataFrame, key: str, columns: Sequence[str], fixes: DataFrame
) -> DataFrame:
    """Overwrite cells in ``columns`` with their latest fix, truncated for integer columns."""
    require_columns(df, key)
    require_numeric(df, *columns)
    updates = {}
    for name in columns:
        value = F.col(f"{name}_fix")
        if column_family(df, name) == "int":
            value = truncate(value)
        value = value.try_cast(df.schema[name].dataType)
        updates[name] = F.when(F.isnotnull(f"{name}_fix_id"), value).otherwise(
            F.col(name)
        )
    joined = df.join(get_latest_fixes(fixes, key, columns), key, "left")
    return joined.withColumns(updates).select(df.columns)


def find_rejected_fixes(
    fixes: DataFrame, df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the fixes that match no cell in ``columns``, each with a rejection ``reason``."""
    flagged = mark_orphans(fixes, "row_id", df, key)
    reason = _rejection_reason(columns, F.col("is_orphan")).alias("reason")
    return flagged.select(*fixes.columns, reason).dropna(subset="reason")


def get_fix_outcomes(
    fixes: DataFrame, df: DataFrame, key: str, ranges: Mapping[str, Range]
) -> DataFrame:
    """Return each fix's ``status``, overwritten ``old_value`` and before/after outlier flags.

    The status is ``applied``, ``superseded`` by a later fix to the cell, or a rejection reason.
    """
    cell_key = ["row_id", "column_name"]
    column = F.col("column_name")
    # The struct is never null, so a fix that sets a cell to null is carried forward like any other.
    wrapped_fixes = fixes.withColumn(
        "written", F.struct(missing_to_null(fixes, "new_value").alias("value"))
    )
    history = with_previous(
        wrapped_fixes, cell_key, ["fix_id"], {"previous": "written"}
    )

    originals = df.select(
        key, *(as_double(df, name).alias(f"{name}_original") for name in ranges)
    )
    target_rows = originals.join(get_latest_fixes(fixes, key, list(ranges)), key)
    target_rows = target_rows.withColumnRenamed(key, "row_id").withColumn(
        "row_exists", F.lit(True)
    )

    def is_out_of_range(value: Column) -> Column:
        return map_column_values(
            column, {name: bounds.excludes(value) for name, bounds in ranges.items()}
        )

    rejection = _rejection_reason(list(ranges), F.isnull("row_exists"))
    latest_fix_id = map_column_values(
        column, {name: F.col(f"{name}_fix_id") for name in ranges}
    )
    original = map_column_values(
        column, {name: F.col(f"{name}_original") for name in ranges}
    )
    old_value = F.when(F.isnull("previous"), original).otherwise(
        F.col("previous.value")
    )
    accepted_status = F.when(F.col("fix_id") < latest_fix_id, "superseded").otherwise(
        "applied"
    )
    details = {
        "old_value": old_value,
        "was_outlier": is_out_of_range(old_value),
        "is_outlier": is_out_of_range(F.col("new_value")),
    }
    return lookup_join(history, target_rows, ["row_id"], keys_like=fixes).select(
        "fix_id",
        F.coalesce(rejection, accepted_status).alias("status"),
        *(
            F.when(rejection.isNull(), value).alias(name)
            for name, value in details.items()
        ),
    )


def _rejection_reason(columns: Sequence[str], row_is_unknown: Column) -> Column:
    return (
        F.when(F.isnull("row_id") | F.isnull("column_name"), "incomplete")
        .when(~F.col("column_name").isin(*columns), "unknown_column")
        .when(row_is_unknown, "unknown_row")
    )

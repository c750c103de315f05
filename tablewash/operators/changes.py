"""Build a cell-level change log for a repair, and roll the repair back from that log."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tablewash.functions.missing import missing_to_null
from tablewash.operators.totals import alias_columns
from tablewash.schema import column_type, require_columns


def build_change_log(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    repair: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return one row for each cell in ``columns`` that ``repair`` changes.

    Numbers are compared by value and logged in ``old_number`` and ``new_number``; other types are
    logged in ``old_text`` and ``new_text``. The old values pass through the repair in a temporary
    column, which avoids joining the original and repaired tables.
    """
    require_columns(df, key)
    old_cells = F.struct(*(_cell_struct(df, name).alias(name) for name in columns))
    repaired = repair(df.withColumn("_old", old_cells))
    entries = []
    for name in columns:
        old = F.col("_old")[name]
        new = _cell_struct(repaired, name)
        entry = {
            "column_name": F.lit(name),
            "old_number": old["number"],
            "new_number": new["number"],
            "old_text": old["text"],
            "new_text": new["text"],
        }
        entries.append(F.when(old != new, F.struct(*alias_columns(entry))))
    return repaired.select(key, F.inline(F.array(*entries))).dropna(
        subset="column_name"
    )


def undo_changes(
    df: DataFrame, key: str, columns: Sequence[str], change_log: DataFrame
) -> DataFrame:
    """Restore the old values from a change log. Numeric ``columns`` are returned as doubles."""
    require_columns(df, key)
    aggregates, restored = {}, {}
    for name in columns:
        old = F.struct(
            F.col("old_number" if _is_numeric(df, name) else "old_text").alias("value")
        )
        aggregates[f"_old_{name}"] = F.max(F.when(F.col("column_name") == name, old))
        entry = F.col(f"_old_{name}")
        restored[name] = F.when(entry.isNotNull(), entry["value"]).otherwise(
            F.col(name)
        )
    old_values = change_log.groupBy(key).agg(*alias_columns(aggregates))
    return df.join(old_values, key, "left").withColumns(restored).select(df.columns)


def _is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(column_type(df, name), NumericType)


def _cell_struct(df: DataFrame, name: str) -> Column:
    value = missing_to_null(df, name)
    null = F.lit(None)
    number, text = (value, null) if _is_numeric(df, name) else (null, value)
    return F.struct(
        number.cast("double").alias("number"), text.cast("string").alias("text")
    )

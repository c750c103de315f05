"""Profiling results in long format: ``column_name``, ``measure``, ``number`` and ``text``.

All inspections share this schema so results from multiple steps can be stored in one table. Counts
and numeric samples go in ``number``; data types and other samples go in ``text``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.missing import is_missing, missing_to_null
from tablewash.functions.numbers import as_bigint
from tablewash.operators.normalize import normalize_dates
from tablewash.operators.profile import profile_columns, profile_schema, sample_values
from tablewash.operators.totals import conditional_counts, alias_columns
from tablewash.schema import column_family

WHOLE_TABLE = "*"


def inspect_table(df: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Report ``n_missing`` and ``data_type`` per column, plus one-row ``totals`` or ``n_rows``."""
    totals = df.agg(F.count("*").alias("n_rows")) if totals is None else totals
    profile = profile_schema(df).select("column_name", "n_missing", "data_type")
    return _unpivot_measures(profile).union(
        _unpivot_measures(totals.withColumn("column_name", F.lit(WHOLE_TABLE)))
    )


def inspect_column(
    df: DataFrame, column: str, key: str, n_samples: int, skip_missing: bool = False
) -> DataFrame:
    """Return a column's profile and its first values, labeled ``sample_1``, ``sample_2``, etc.

    Numeric keys are sorted numerically, even if they have been cast to strings.
    """
    source_df = df.filter(~is_missing(df, column)) if skip_missing else df
    values_df = source_df.select(
        F.struct(as_bigint(df, key), key).alias("order"),
        missing_to_null(df, column).alias("cell"),
    )
    first_values = sample_values(values_df, ["cell"], "order", n_samples)
    measure_name = F.concat(F.lit("sample_"), "position")
    samples = first_values.select(
        F.lit(column),
        *alias_columns(_measure_fields(first_values, "value", measure_name))
    )
    return _unpivot_measures(profile_columns(df, [column])).union(samples)


def inspect_dates(df: DataFrame, column: str) -> DataFrame:
    """Count parseable dates (``dates_read``) and unparseable or null values (``dates_unread``)."""
    flagged = normalize_dates(df.select(column), column, flag="_read")
    counts = flagged.agg(
        *conditional_counts(
            {"dates_read": F.col("_read"), "dates_unread": ~F.col("_read")}
        )
    )
    return _unpivot_measures(counts.withColumn("column_name", F.lit(column)))


def _unpivot_measures(wide_df: DataFrame) -> DataFrame:
    names = [name for name in wide_df.columns if name != "column_name"]
    measures = [
        F.struct(*alias_columns(_measure_fields(wide_df, name, F.lit(name))))
        for name in names
    ]
    return wide_df.select("column_name", F.inline(F.array(*measures)))


def _measure_fields(
    df: DataFrame, column: str, measure_name: Column
) -> dict[str, Column]:
    family = column_family(df, column)
    number = F.lit(None)
    text = F.col(column)
    if family in ("int", "float", "decimal"):
        number, text = text, number
    elif family == "timestamp":
        text = F.substring_index(text.cast("string"), ".", 1)
    return {
        "measure": measure_name,
        "number": number.cast("double"),
        "text": text.cast("string"),
    }

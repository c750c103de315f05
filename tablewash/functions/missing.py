"""Detect missing values: null in any column, and NaN in a float column.

Spark treats NaN as a value that is greater than every number, so it has to be excluded
explicitly. Empty strings and placeholders such as ``N/A`` are not considered missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.schema import column_family


def is_missing(df: DataFrame, column: str) -> Column:
    """Return true where the column is null or NaN; never null."""
    if column_family(df, column) == "float":
        return F.isnull(column) | F.isnan(column)
    return F.isnull(column)


def missing_to_null(df: DataFrame, column: str) -> Column:
    """Return the column with NaN replaced by null."""
    if column_family(df, column) == "float":
        return F.when(~F.isnan(column), F.col(column))
    return F.col(column)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)

"""Validation of column arguments against a DataFrame's schema.

Spark resolves names case-insensitively and ``withColumn`` silently adds a misspelled column, so
operators validate their arguments here first and raise ``ValueError`` before any job starts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ``ValueError`` unless every name exactly matches a column of ``df``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(
            f"unknown column {missing[0]!r}; the columns are {', '.join(df.columns)}"
        )


def column_type(df: DataFrame, name: str) -> DataType:
    require_columns(df, name)
    return df.schema[name].dataType


def type_family(data_type: DataType) -> str:
    """Map a type to ``int``, ``float``, ``str`` or ``timestamp``, falling back to its type name."""
    if isinstance(data_type, IntegralType):
        return "int"
    if isinstance(data_type, (FloatType, DoubleType)):
        return "float"
    if isinstance(data_type, StringType):
        return "str"
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return "timestamp"
    return data_type.typeName()


def column_family(df: DataFrame, name: str) -> str:
    return type_family(column_type(df, name))


def require_text(df: DataFrame, *names: str) -> None:
    for name in names:
        if column_family(df, name) != "str":
            raise ValueError(f"column {name!r} does not hold text")


def require_numeric(df: DataFrame, *names: str) -> None:
    for name in names:
        if not isinstance(column_type(df, name), NumericType):
            raise ValueError(f"column {name!r} does not hold numbers")

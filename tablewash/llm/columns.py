"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.operators.totals import alias_columns

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(column: str | Column) -> Column:
    """Replace nulls with empty strings."""
    return F.coalesce(column, F.lit(""))


def encode_utf8(column: str | Column) -> Column:
    return null_to_empty(column).cast("binary")


def row_key(key: str, text_col: str) -> Column:
    """Hash the ID and text into a non-null join key. Rows match only if both are equal."""
    parts = [F.col(key).cast("string"), F.xxhash64(text_col).cast("string")]
    return F.unhex(F.md5(F.concat_ws(":", *parts)))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` reads it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def pack_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Add ``temp_cols``, nesting the input columns in a ``row`` struct to avoid name collisions."""
    return df.select(F.struct("*").alias("row"), *alias_columns(temp_cols))


def unpack_row(packed_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_cols``, replacing columns of the same name."""
    names_by_lowercase = {name.lower(): name for name in result_cols}
    columns = {
        names_by_lowercase.get(name.lower(), name): F.col("row")[name]
        for name in packed_df.schema["row"].dataType.names
    }
    return packed_df.select(*alias_columns(columns | result_cols))

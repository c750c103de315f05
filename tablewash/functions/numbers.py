"""Numeric string parsing, with exact truncation and rounding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.missing import finite_or_null, missing_to_null
from tablewash.schema import column_family

# Stricter than Spark's cast, which also accepts "7d", "NaN" and "0x1p3".
_NUMBER_PATTERN = r"\A\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"
_INTEGER_PART_PATTERN = r"\A\s*([+-]?\d++)(?:\.\d*+)?\s*\z"


def parse_number(text: Column) -> Column:
    """Parse a finite double, or return null. Allows padding, a sign, a dot and an exponent."""
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def truncate(value: Column) -> Column:
    """Truncate a double toward zero to a bigint; null if it is not finite or overflows."""
    return F.when(value < 2.0**63, value.try_cast("long"))


def parse_truncated(text: Column) -> Column:
    """Parse a numeric string and truncate it to a bigint. Plain digits stay exact beyond 2**53."""
    integer_part = F.regexp_extract(text, _INTEGER_PART_PATTERN, 1)
    return F.when(integer_part != "", integer_part.try_cast("long")).otherwise(
        truncate(parse_number(text))
    )


def as_double(df: DataFrame, column: str) -> Column:
    """Cast a string or numeric column to double; missing and malformed values become null."""
    if column_family(df, column) == "str":
        return parse_number(F.col(column))
    return missing_to_null(df, column).cast("double")


def as_bigint(df: DataFrame, column: str) -> Column:
    """Truncate a string or numeric column to bigint; null if missing, malformed or out of range."""
    family = column_family(df, column)
    if family == "str":
        return parse_truncated(F.col(column))
    return (
        truncate(F.col(column)) if family == "float" else F.col(column).try_cast("long")
    )


def round_to_cents(value: Column) -> Column:
    """Round a double's exact binary value to two places, ties to even, as Python does.

    Spark's ``round`` and ``bround`` use the decimal string form, so they round 2.675, which is
    stored as 2.67499..., up to 2.68. Multiplying by 100 can create a similar false tie. The
    product's rounding error, recovered exactly by Dekker's split, sets the rounding direction.
    """
    cents = value * 100.0
    scaled = value * (2.0**27 + 1)
    high = scaled - (scaled - value)
    error = (high * 100.0 - cents) + (value - high) * 100.0
    tie_correction = F.when(
        F.abs(cents - F.rint(cents)) == 0.5, F.signum(error) / 2
    ).otherwise(0.0)
    return F.when(
        F.abs(cents) < 2.0**53, F.rint(cents + tie_correction) / 100.0
    ).otherwise(value)

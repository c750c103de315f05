"""Normalize columns to a standard format, data type or currency."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.functions.dates import DATE_FORMATS, parse_date
from tablewash.functions.missing import missing_to_null
from tablewash.functions.money import (
    USD_RATES,
    exchange_rate,
    extract_amount,
    strip_amount,
)
from tablewash.functions.numbers import as_bigint, as_double, round_to_cents
from tablewash.functions.phones import PHONE_LENGTH, bare_phone
from tablewash.functions.text import normalize_whitespace
from tablewash.schema import column_family, require_numeric, require_text

_MONEY_PARSERS = {"extract": extract_amount, "strip": strip_amount}


def normalize_dates(
    df: DataFrame,
    column: str,
    formats: Sequence[str] = DATE_FORMATS,
    flag: str | None = None,
) -> DataFrame:
    """Format parseable dates as YYYY-MM-DD, leaving other values unchanged.

    ``flag`` names an optional boolean column indicating whether the value was parsed.
    """
    require_text(df, column)
    updates = {column: F.coalesce(F.col("_date").cast("string"), column)}
    if flag:
        updates[flag] = F.isnotnull("_date")
    return (
        df.withColumn("_date", normalize_whitespace(F.col(column)))
        .withColumn("_date", parse_date(F.col("_date"), formats))
        .withColumns(updates)
        .drop("_date")
    )


def normalize_phones(
    df: DataFrame, column: str, length: int = PHONE_LENGTH, keep_nulls: bool = False
) -> DataFrame:
    """Keep the last ``length`` digits. Nulls become empty strings unless ``keep_nulls`` is set."""
    require_text(df, column)
    phone = bare_phone(F.col(column), length)
    return df.withColumn(
        column, F.when(F.isnotnull(column), phone) if keep_nulls else phone
    )


def lowercase(df: DataFrame, column: str) -> DataFrame:
    require_text(df, column)
    return df.withColumn(column, F.lower(column))


def uppercase(df: DataFrame, column: str) -> DataFrame:
    require_text(df, column)
    return df.withColumn(column, F.upper(column))


def cast_int(df: DataFrame, column: str, default: int | None = 0) -> DataFrame:
    """Truncate toward zero to bigint; missing, invalid or overflowing values become ``default``."""
    return df.withColumn(column, F.coalesce(as_bigint(df, column), F.lit(default)))


def cast_float(df: DataFrame, column: str) -> DataFrame:
    """Cast the column to double; missing and invalid values become null."""
    return df.withColumn(column, as_double(df, column))


def cast_string(df: DataFrame, column: str) -> DataFrame:
    """Cast the column to string; missing values become null."""
    return df.withColumn(column, missing_to_null(df, column).cast("string"))


CASTS = {
    "int": cast_int,
    "integer": cast_int,
    "float": cast_float,
    "double": cast_float,
    "str": cast_string,
    "string": cast_string,
}


def cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast each column to a type in ``CASTS`` (case-insensitive). Bad values never fail the job."""
    for column, target in target_types.items():
        cast_fn = CASTS.get(str(target).lower())
        if cast_fn is None:
            raise ValueError(
                f"unknown target type {target!r}; use one of {', '.join(CASTS)}"
            )
        df = cast_fn(df, column)
    return df


def parse_money(
    df: DataFrame, column: str, mode: Literal["extract", "strip"] = "extract"
) -> DataFrame:
    """Parse price strings as doubles using ``extract_amount`` or the simpler ``strip_amount``.

    A column that is already numeric keeps its values.
    """
    if mode not in _MONEY_PARSERS:
        raise ValueError(
            f"unknown mode {mode!r}; use one of {', '.join(_MONEY_PARSERS)}"
        )
    if column_family(df, column) != "str":
        return cast_float(df, column)
    return df.withColumn(column, _MONEY_PARSERS[mode](F.col(column)))


def convert_currency(
    df: DataFrame,
    amount: str,
    code: str,
    rates: Mapping[str, float] = USD_RATES,
    target: str = "USD",
    default_rate: float | None = None,
) -> DataFrame:
    """Convert ``amount`` at the rate for ``code``, round to cents and set ``code`` to ``target``.

    Rows with an unknown or null code use ``default_rate``. Without a default they stay unconverted
    so that validation can still detect them. Missing amounts become null.
    """
    require_numeric(df, amount)
    require_text(df, code)
    rate = F.coalesce(exchange_rate(F.col(code), rates), F.lit(default_rate))
    has_rate = F.isnotnull("_rate")
    value = as_double(df, amount)
    return (
        df.withColumn("_rate", rate)
        .withColumn("_product", value * F.col("_rate"))
        .withColumns(
            {
                amount: F.when(has_rate, round_to_cents(F.col("_product"))).otherwise(
                    value
                ),
                code: F.when(has_rate, target).otherwise(F.col(code)),
            }
        )
        .drop("_rate", "_product")
    )

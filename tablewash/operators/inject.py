"""Inject known defects into a clean table to test a cleaning job at full scale.

Every pattern depends only on an integer key, so it is deterministic across clusters and retries.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.dates import parse_date
from tablewash.operators.totals import alias_columns, sum_or_zero
from tablewash.schema import require_columns


class DuplicateSpec(NamedTuple):
    """Copy ``number`` (1-based) of the rows matching ``where``, with optional column overrides."""

    number: int
    where: Column
    changes: Mapping[str, Column] | None = None


def positive_mod(key: str, modulus: int) -> Column:
    """Return the non-negative remainder of ``key`` divided by ``modulus``."""
    return F.pmod(key, F.lit(modulus))


def round_robin(key: str, options: Sequence[Column]) -> Column:
    """Select the option at index ``key`` modulo the number of options."""
    bucket = positive_mod(key, len(options))
    return F.coalesce(
        *(F.when(bucket == index, option) for index, option in enumerate(options))
    )


def inject_nulls(df: DataFrame, key: str, periods: Mapping[str, int]) -> DataFrame:
    """Set each column to null in rows whose ``key`` is divisible by the column's period."""
    require_columns(df, key, *periods)
    return df.withColumns(
        {
            name: F.when(positive_mod(key, n) != 0, F.col(name))
            for name, n in periods.items()
        }
    )


def inject_duplicates(
    df: DataFrame, key: str, specs: Sequence[DuplicateSpec]
) -> DataFrame:
    """Append duplicate rows and add a ``copy_no`` column that is 0 for the originals.

    Each duplicate's key is offset by its copy number times the key span, so keys stay unique.
    """
    require_columns(df, key, *(name for spec in specs for name in spec.changes or {}))
    key_span = df.agg(F.max(key) - F.min(key) + 1).scalar()
    versions = []
    for spec in [DuplicateSpec(0, F.lit(True)), *specs]:
        fields = {name: F.col(name) for name in df.columns} | dict(spec.changes or {})
        row = F.struct(*alias_columns(fields), F.lit(spec.number).alias("copy_no"))
        versions.append(F.when(spec.where, row))
    exploded = df.select(F.inline(F.array(*versions))).dropna(subset="copy_no")
    return exploded.withColumn(key, F.col(key) + F.col("copy_no") * key_span)


def inject_format_noise(
    df: DataFrame, key: str, variants: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Add or replace string columns, cycling through their format variants by ``key``."""
    require_columns(df, key)
    return df.withColumns(
        {name: round_robin(key, options) for name, options in variants.items()}
    )


def inject_violations(
    df: DataFrame, column: str, cases: Sequence[tuple[Column, Column]]
) -> DataFrame:
    """Replace values in ``column`` using the first matching ``(condition, bad value)`` case."""
    require_columns(df, column)
    value = F.col(column)
    for condition, bad_value in reversed(cases):
        value = F.when(condition, bad_value).otherwise(value)
    return df.withColumn(column, value)


def measure_date_recovery(
    df: DataFrame, column: str, formats: Sequence[str]
) -> DataFrame:
    """Format known dates with each pattern, parse them without a format hint, and count outcomes.

    Returns one row per format, with its 1-based index in ``spelling``. Each distinct date is
    round-tripped only once per format.
    """
    require_columns(df, column)
    day = F.col("day")
    parsed = F.col("read")
    count = F.col("count")
    date_counts = df.groupBy(F.col(column).cast("date").alias("day")).count().dropna()
    # A zero-count placeholder keeps every format in the result when there are no dates.
    placeholder = df.sparkSession.sql("SELECT DATE '2000-01-01' AS day, 0L AS count")
    formatted = F.array(*(F.date_format(day, fmt) for fmt in formats))
    metrics = {
        "n_values": sum_or_zero(count),
        "n_recovered": sum_or_zero(F.when(parsed == day, count)),
        "n_misread": sum_or_zero(F.when(parsed != day, count)),
        "n_unread": sum_or_zero(F.when(parsed.isNull(), count)),
    }
    return (
        date_counts.unionByName(placeholder)
        .select(day, count, F.posexplode(formatted))
        .withColumn("read", parse_date(F.col("col")))
        .groupBy((F.col("pos") + 1).alias("spelling"))
        .agg(*alias_columns(metrics))
    )

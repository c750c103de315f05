"""Find and remove duplicate rows.

Deduplication uses aggregation rather than a window, so rows with a hot key are partially aggregated
before the shuffle. Nulls compare equal, and NaN is treated as null. ``order_by`` determines which
row is first; it must be non-null, and may tie only between identical rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.missing import is_missing, missing_to_null
from tablewash.operators.skew import (
    is_broadcastable,
    lookup_join,
    materialize_unless_small,
)
from tablewash.operators.totals import count_true, alias_columns
from tablewash.schema import column_family, require_columns, require_text
from tablewash.sources.scratch import materialize_and_count

Key = Sequence[str | Column]

_FIXED_WIDTH_FAMILIES = ("int", "float", "timestamp", "date", "boolean")


def keep_first(
    df: DataFrame, key: Key, order_by: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the first row per key, unchanged, plus any per-key aggregates in ``totals``."""
    return _keep_one_per_key(df, key, order_by, F.min_by, totals)


def keep_last(
    df: DataFrame, key: Key, order_by: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the last row per key, unchanged, plus any per-key aggregates in ``totals``."""
    return _keep_one_per_key(df, key, order_by, F.max_by, totals)


def exact_key(df: DataFrame, columns: Sequence[str]) -> list[str | Column]:
    """Build a grouping key for exact matches on ``columns``, treating NaN as null."""
    return [
        missing_to_null(df, name) if column_family(df, name) == "float" else name
        for name in columns
    ]


def dedup_exact(
    df: DataFrame, order_by: str, columns: Sequence[str] | None = None, **totals: Column
) -> DataFrame:
    """Deduplicate on ``columns`` (default: all except ``order_by``), keeping the first row."""
    key_columns = (
        [name for name in df.columns if name != order_by]
        if columns is None
        else columns
    )
    return keep_first(df, exact_key(df, key_columns), [order_by], **totals)


def dedup_casefold(
    df: DataFrame,
    order_by: str,
    column: str,
    keep_null_keys: bool = False,
    **totals: Column,
) -> DataFrame:
    """Deduplicate on the lowercased ``column``, keeping the first row.

    Rows with a null key count as duplicates of each other unless ``keep_null_keys`` is set.
    """
    require_text(df, column)
    key = [F.lower(column)]
    if keep_null_keys:
        key.append(F.when(F.isnull(column), F.col(order_by)))
    return keep_first(df, key, [order_by], **totals)


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its occurrence count in ``_copies``.

    Rows with a unique hash have no duplicates and skip the shuffle. The rest are compared on every
    column, as are all rows if there are too many duplicate hashes to broadcast.
    """
    # Maps cannot be hashed, and strings that are equal under a collation may hash differently.
    hashable = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and " collate " not in dtype
    ]
    hashed = df.withColumn("_row_hash", F.xxhash64(F.lit(0), *exact_key(df, hashable)))
    duplicate_hashes = (
        hashed.groupBy("_row_hash").count().filter(F.col("count") > 1).drop("count")
    )
    duplicate_hashes, n_duplicate_hashes = materialize_and_count(
        duplicate_hashes, F.lit(True)
    )
    one = F.lit(1).cast("bigint")
    if not n_duplicate_hashes:
        return df.withColumn("_copies", one)
    if not is_broadcastable(duplicate_hashes):
        return _count_identical_rows(df)
    unique_rows = lookup_join(
        hashed, duplicate_hashes, ["_row_hash"], "left_anti"
    ).drop("_row_hash")
    candidates = lookup_join(hashed, duplicate_hashes, ["_row_hash"], "left_semi").drop(
        "_row_hash"
    )
    return unique_rows.withColumn("_copies", one).unionByName(
        _count_identical_rows(candidates)
    )


def mark_duplicates(
    df: DataFrame, order_by: str, key: Key, output_column: str = "first_id"
) -> DataFrame:
    """Add ``output_column`` with the minimum ``order_by`` value for each row's key.

    A row is a duplicate if that value differs from its own ``order_by``. Only duplicate keys are
    joined back.
    """
    require_columns(df, order_by)
    key_exprs = {
        f"_key_{i}": F.col(k) if isinstance(k, str) else k for i, k in enumerate(key)
    }
    keyed = df.withColumns(key_exprs)
    duplicate_keys = (
        keyed.groupBy(*key_exprs)
        .agg(F.min(order_by).alias(output_column), F.count("*").alias("_n"))
        .filter(F.col("_n") > 1)
        .drop("_n")
    )
    joined = lookup_join(
        keyed, materialize_unless_small(duplicate_keys), list(key_exprs), null_safe=True
    )
    return joined.withColumn(output_column, F.coalesce(output_column, order_by)).drop(
        *key_exprs
    )


def build_golden_records(
    df: DataFrame, order_by: str, key: Column, columns: Sequence[str]
) -> DataFrame:
    """Merge the rows for each key into its first row. Rows with a null key are not merged.

    Each of ``columns`` takes the first non-missing value in the group. ``n_rows`` counts the merged
    rows, and ``n_conflicts`` counts the columns with conflicting values.
    """
    require_columns(df, order_by)
    sort_keys = {
        name: F.when(~is_missing(df, name), F.col(order_by)) for name in columns
    }
    first_values = {
        name: F.min_by(name, sort_keys.get(name, order_by)) for name in df.columns
    }
    values = [missing_to_null(df, name) for name in columns]
    n_conflicts = count_true(~F.min(value).eqNullSafe(F.max(value)) for value in values)
    return (
        df.groupBy(
            key.alias("_key"), F.when(key.isNull(), F.col(order_by)).alias("_alone")
        )
        .agg(
            *alias_columns(
                {**first_values, "n_rows": F.count("*"), "n_conflicts": n_conflicts}
            )
        )
        .drop("_key", "_alone")
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``key`` values that occur in multiple rows, with ``n_rows`` and ``n_versions``.

    One version means the rows are exact duplicates; more than one means they conflict.
    """
    require_columns(df, *key)
    versions = df.groupBy(
        *(missing_to_null(df, name).alias(name) for name in df.columns)
    )
    return (
        versions.agg(F.count("*").alias("_copies"))
        .groupBy(*key)
        .agg(F.sum("_copies").alias("n_rows"), F.count("*").alias("n_versions"))
        .filter(F.col("n_rows") > 1)
    )


def _count_identical_rows(df: DataFrame) -> DataFrame:
    float_columns = [name for name in df.columns if column_family(df, name) == "float"]
    group_keys = [
        missing_to_null(df, c).alias(f"_{c}") if c in float_columns else c
        for c in df.columns
    ]
    aggregates = {
        "_copies": F.count("*"),
        **{name: F.max(name) for name in float_columns},
    }
    return (
        df.groupBy(*group_keys)
        .agg(*alias_columns(aggregates))
        .select(*df.columns, "_copies")
    )


def _keep_one_per_key(
    df: DataFrame,
    key: Key,
    order_by: Sequence[str],
    agg_fn: Callable[[Column | str, Column], Column],
    totals: dict[str, Column],
) -> DataFrame:
    key_columns = [k for k in key if isinstance(k, str)]
    require_columns(df, *key_columns, *order_by)
    group_keys = [
        k if isinstance(k, str) else k.alias(f"_key_{i}") for i, k in enumerate(key)
    ]
    sort_key = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    output_columns = [name for name in df.columns if name not in totals]
    value_columns = [name for name in output_columns if name not in key_columns]
    if all(column_family(df, name) in _FIXED_WIDTH_FAMILIES for name in value_columns):
        # Aggregating fixed-width columns separately lets Spark use hash instead of sort aggregation.
        survivor = F.struct(
            *(agg_fn(name, sort_key).alias(name) for name in value_columns)
        )
    else:
        survivor = agg_fn(F.struct(*value_columns), sort_key)
    return (
        df.groupBy(*group_keys)
        .agg(survivor.alias("_survivor"), *alias_columns(totals))
        .select(*key_columns, "_survivor.*", *totals)
        .select(*output_columns, *totals)
    )

"""Skew-aware forward fills and running totals over each key's history.

A plain window sorts all of a key's rows in one task. Here a hot key's history is range-partitioned
into blocks that are processed independently; only one summary row per block is carried forward.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.operators.skew import (
    HotKeys,
    find_hot_keys,
    lookup_join,
    materialize_unless_small,
)
from tablewash.operators.totals import count_true, alias_columns
from tablewash.schema import require_columns
from tablewash.sources.scratch import materialize


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add columns holding the last non-null value from preceding rows with the same key.

    ``columns`` maps output names to source columns. ``order_by`` must be unique within a key.
    ``keys_like`` is a cheaper DataFrame to use in place of ``df`` for hot key detection.
    """
    require_columns(df, *key, *order_by, *columns.values())
    hot_keys = find_hot_keys(df if keys_like is None else keys_like, key)
    if hot_keys is None:
        return _previous_by_window(df, key, order_by, columns)
    unskewed_df = _previous_by_window(
        df.filter(~hot_keys.contain(*key)), key, order_by, columns
    )
    return unskewed_df.unionByName(
        _previous_in_blocks(df, hot_keys, key, order_by, columns)
    )


def with_running_total(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str | Column],
    column: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``column`` per key, including the current row.

    ``order_by`` must be unique within a key. Every key is treated as hot. ``key`` may be empty.
    """
    partitioned = df.repartitionByRange(*key, *order_by).withColumn(
        "_block", F.spark_partition_id()
    )
    blocks = materialize(partitioned)
    block_key = [*key, "_block"]
    preceding_total = F.sum(column).over(
        Window.partitionBy(*key).orderBy("_block")
    ) - F.col(column)
    summaries = blocks.groupBy(*block_key).agg(F.sum(column).alias(column))
    offsets = summaries.select(*block_key, preceding_total.alias("_carried"))
    block_cumsum = F.sum(column).over(Window.partitionBy(*block_key).orderBy(*order_by))
    joined = lookup_join(
        blocks, materialize_unless_small(offsets), block_key, null_safe=True
    )
    return joined.select(
        *df.columns, (F.col("_carried") + block_cumsum).alias(output_col)
    )


def fill_from_history(
    updates: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    master: DataFrame,
    master_key: str,
) -> DataFrame:
    """Forward-fill nulls within each key, falling back to the key's master record.

    Redelivered updates are deduplicated. ``n_filled`` counts the values filled in each row.
    """
    require_columns(master, master_key, *columns)
    previous_cols = {f"_earlier_{name}": name for name in columns}
    initial_cols = {f"_initial_{name}": F.col(name) for name in columns}
    history = with_previous(
        updates.distinct(), [key], order_by, previous_cols, keys_like=updates
    )
    initial_df = master.select(
        F.col(master_key).alias(key), *alias_columns(initial_cols)
    )
    filled = {
        name: F.coalesce(name, f"_earlier_{name}", f"_initial_{name}")
        for name in columns
    }
    n_filled = count_true(
        F.isnull(name) & value.isNotNull() for name, value in filled.items()
    )
    return (
        lookup_join(history, initial_df, [key], keys_like=updates)
        .withColumns({**filled, "n_filled": n_filled})
        .drop(*previous_cols, *initial_cols)
    )


def _previous_by_window(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, str],
) -> DataFrame:
    window = (
        Window.partitionBy(*key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: F.last(column, ignorenulls=True).over(window)
            for name, column in columns.items()
        }
    )


def _previous_in_blocks(
    df: DataFrame,
    hot_keys: HotKeys,
    key: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, str],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both consumers the same blocks.
    blocks = materialize(
        df.filter(hot_keys.contain(*key))
        .repartitionByRange(hot_keys.ways + len(hot_keys.hashes), *key, *order_by)
        .withColumn("_block", F.spark_partition_id())
    )
    block_key = [*key, "_block"]
    last_values = {
        name: F.max_by(column, F.when(F.isnotnull(column), F.struct(*order_by)))
        for name, column in columns.items()
    }
    carry_cols = {f"_carried_{name}": name for name in columns}
    summaries = blocks.groupBy(*block_key).agg(*alias_columns(last_values))
    carry_in = _previous_by_window(summaries, key, ["_block"], carry_cols).drop(
        *columns
    )
    previous_in_block = _previous_by_window(blocks, block_key, order_by, columns)
    return (
        lookup_join(
            previous_in_block, carry_in, block_key, null_safe=True, keys_like=blocks
        )
        .withColumns(
            {
                name: F.coalesce(name, carry_col)
                for carry_col, name in carry_cols.items()
            }
        )
        .drop("_block", *carry_cols)
    )

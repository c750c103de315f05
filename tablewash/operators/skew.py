"""Skew-aware joins that use broadcasting and hot key salting.

Dirty data is often skewed by null keys and shared values, such as a walk-in customer ID or a shared
email address. Adaptive query execution (AQE) handles skew only in some plans, and not when the
other side of the join is an aggregate.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tablewash.sources.scratch import input_bytes, materialize

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 20
_MAX_HOT_KEYS = 1000
_ROW_GENERATOR_PATTERN = re.compile(r"^[ :+-]*(Generate|MapIn|FlatMap)", re.MULTILINE)
_FAN_OUT_JOIN_PATTERN = re.compile(
    r"^[ :+-]*Join (?!LeftSemi|LeftAnti|Existence)", re.MULTILINE
)


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the skewed join keys, and the number of salt buckets (``ways``) to use for them."""

    hashes: tuple[int, ...]
    ways: int

    def contain(self, *key: Column | str) -> Column:
        return F.xxhash64(*key).isin(*self.hashes)


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> HotKeys | None:
    """Estimate from a sample which keys each fill more than half a shuffle partition.

    The estimate only affects partitioning, never query results.
    """
    n_half_partitions = 2 * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_df = df.select(F.xxhash64(*key).alias("hash")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    counts_df = (
        sample_df.rollup("hash").count().filter(F.col("count") >= _MIN_SAMPLED_ROWS)
    )
    top_counts = dict(counts_df.orderBy(F.desc("count")).take(_MAX_HOT_KEYS + 1))
    n_sampled = top_counts.pop(None, 0)
    hot_counts = {
        key_hash: n
        for key_hash, n in top_counts.items()
        if n * n_half_partitions > n_sampled
    }
    if not hot_counts:
        return None
    return HotKeys(
        tuple(hot_counts),
        ways=math.ceil(4 * n_half_partitions * max(hot_counts.values()) / n_sampled),
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is known to be small enough for Spark to broadcast.

    Input size is a valid bound only if the plan has no row fan-out. Spark's size estimate accounts
    for joins, but not for generators such as ``explode`` or Python map operators, so plans that
    contain those return false until they are materialized.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    plan_text = plan.toString()
    size_bytes = int(plan.stats().sizeInBytes())
    if _ROW_GENERATOR_PATTERN.search(plan_text):
        return False
    if not _FAN_OUT_JOIN_PATTERN.search(plan_text):
        size_bytes = min(size_bytes, input_bytes(df))
    return size_bytes <= broadcast_limit(df.sparkSession)


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is already known to be broadcastable.

    Spark estimates an aggregate to be as large as its input. Materializing reveals its actual size,
    so ``lookup_join`` can broadcast a small result and avoid shuffling the other side.
    """
    return df if is_broadcastable(df) else materialize(df)


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``left`` to a lookup table with few rows per key, keeping the left join key columns.

    ``right`` is broadcast if it is small enough. Otherwise hot keys are salted: their left rows are
    distributed across salt buckets, and their right rows are replicated to each bucket.
    ``keys_like`` is a cheaper DataFrame with all the keys of ``left`` and a similar distribution.
    """
    key_aliases = {name: f"_right_{name}" for name in on}
    right = right.withColumnsRenamed(key_aliases)
    join_conditions = [
        (
            F.col(name).eqNullSafe(F.col(alias))
            if null_safe
            else F.col(name) == F.col(alias)
        )
        for name, alias in key_aliases.items()
    ]
    if is_broadcastable(right):
        return left.join(F.broadcast(right), join_conditions, how).drop(
            *key_aliases.values()
        )

    left_keys_df = (left if keys_like is None else keys_like).select(*on)
    if is_broadcastable(left_keys_df):
        # Spark cannot broadcast the left side of a left outer join, but its keys can prefilter the right.
        right = right.join(
            F.broadcast(left_keys_df.distinct()), join_conditions, "left_semi"
        )
    if hot_keys := find_hot_keys(left_keys_df, on):
        right_key = [
            F.col(key_aliases[name]).try_cast(left.schema[name].dataType) for name in on
        ]
        max_salt = F.when(hot_keys.contain(*right_key), hot_keys.ways - 1).otherwise(0)
        right = right.withColumn(
            "_right_salt", F.explode(F.sequence(F.lit(0), max_salt))
        )
        left = left.withColumn("_salt", _salt(left, on, hot_keys))
        join_conditions.append(F.col("_salt") == F.col("_right_salt"))
    return left.join(right, join_conditions, how).drop(
        "_salt", "_right_salt", *key_aliases.values()
    )


def _salt(df: DataFrame, key: Sequence[str], hot_keys: HotKeys) -> Column:
    """Return the salt bucket for rows with a hot key, and 0 for all other rows.

    Hashes the first atomic non-key column, usually a row ID, with the partition ID, which spreads
    out exact duplicates. Unlike a random salt, both are deterministic across task retries.
    """
    atomic_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    row_id = [name for name in atomic_cols if name not in key][:1]
    salt = F.pmod(F.hash(*row_id, F.spark_partition_id()), F.lit(hot_keys.ways))
    return F.when(hot_keys.contain(*key), salt).otherwise(0)

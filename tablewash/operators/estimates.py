"""Approximate statistics with error bounds, for tables too large to profile exactly every day."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.missing import finite_or_null, is_missing, missing_to_null
from tablewash.operators.profile import aggregate_per_column
from tablewash.operators.skew import broadcast_limit
from tablewash.operators.totals import (
    any_true,
    literal_rows,
    alias_columns,
    share,
    sum_or_zero,
    union_all,
)
from tablewash.schema import column_type, require_columns, require_numeric, require_text

# Each input partition produces one sketch. They are merged in this many groups before the final
# merge, which would otherwise read hundreds of thousands of sketches in one task.
_MERGE_GROUPS = 256

_BLOOM_WORDS = 8
_BLOOM_KEYS_PER_BLOCK = 20


def approx_distinct(
    df: DataFrame, columns: Sequence[str], log_buckets: int = 14
) -> DataFrame:
    """Return each column's exact ``n_values``, ``approx_distinct`` count and ``duplicate_share``.

    HyperLogLog's standard error is below ``1.04 / sqrt(2 ** log_buckets)``: 0.8% by default.
    """

    def build_sketch(name: str) -> Column:
        # Hash the value first, because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(~is_missing(df, name), F.xxhash64(name)), log_buckets
        )

    n_values = sum_or_zero("n_values")
    estimate = F.least(F.hll_sketch_estimate(F.hll_union_agg("sketch")), n_values)
    return (
        _pad_missing_sketches(_partial_sketches(df, columns, build_sketch), columns)
        .groupBy("column_name")
        .agg(n_values.alias("n_values"), estimate.alias("approx_distinct"))
        .withColumn(
            "duplicate_share", 1 - share(F.col("approx_distinct"), F.col("n_values"))
        )
    )


def approx_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.0002,
) -> DataFrame:
    """Return an approximate ``value`` and the exact ``n_values`` per column and ``percentile``.

    The value is one of the column's finite values. Its rank error is below ``rank_error`` with 99%
    confidence, and is extremely unlikely to reach several times that.
    """
    require_numeric(df, *columns)
    finite_values = df.select(
        *(finite_or_null(F.col(name).cast("double")).alias(name) for name in columns)
    )
    # A KLL sketch of size k has a rank error below 3.2 / k, and Spark allows sizes up to 65,535.
    sketch_size = min(math.ceil(3.2 / rank_error), 65_535)
    sketches = _partial_sketches(
        finite_values, columns, lambda name: F.kll_sketch_agg_double(name, sketch_size)
    )
    fractions = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = F.when(
        F.col("n_values") > 0, F.kll_sketch_get_quantile_double("sketch", fractions)
    )
    return (
        _pad_missing_sketches(sketches, columns)
        .groupBy("column_name")
        .agg(
            *alias_columns(
                {
                    "n_values": sum_or_zero("n_values"),
                    "sketch": F.kll_merge_agg_double("sketch"),
                }
            )
        )
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percentile")
        )
        .select(
            "column_name",
            "percentile",
            "n_values",
            F.get(quantiles, "index").alias("value"),
        )
    )


def approx_frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.002,
    error: float = 0.0005,
) -> DataFrame:
    """Return each string column's frequent values, with ``approx_count`` and its ``n_values``.

    The result includes every value with a share of at least ``min_share`` and none below
    ``min_share - error``. Counts are accurate to within ``error * n_values``.
    """
    require_text(df, *columns)
    if not 0 < error < min_share:
        raise ValueError("error must lie between 0 and min_share")
    # A frequent-items sketch that tracks m items has a count error below 3.5 n / m.
    max_items_tracked = F.lit(math.ceil(7 / error))
    k_including_null = F.lit(math.ceil(1 / (min_share - error)) + 1)

    def build_sketch(name: str) -> Column:
        return F.call_function(
            "approx_top_k_accumulate", F.col(name), max_items_tracked
        )

    merged = F.call_function("approx_top_k_combine", F.col("sketch"), max_items_tracked)
    top_k = F.call_function("approx_top_k_estimate", merged, k_including_null)
    return (
        _partial_sketches(df, columns, build_sketch)
        .groupBy("column_name")
        .agg(F.sum("n_values").alias("n_values"), top_k.alias("top"))
        .select(
            "column_name", F.inline("top").alias("value", "approx_count"), "n_values"
        )
        .filter(F.col("approx_count") >= (min_share - error / 2) * F.col("n_values"))
        .dropna(subset="value")
    )


def approx_orphan_keys(
    child: DataFrame, key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return non-null keys that have no parent, with their exact ``n_rows``.

    Parent keys are summarized in a blocked Bloom filter of under four bytes per key. Every returned
    key is a true orphan, and about one orphan key in 15,000 is missed. The filter is a DataFrame
    with one row per block, so it has no size limit. If it can be broadcast, only orphan rows are
    shuffled; otherwise per-key counts are joined to it.
    """
    require_columns(parent, parent_key)
    parent_keys = parent.select(
        F.col(parent_key).try_cast(column_type(child, key)).alias(key)
    )
    n_blocks = parent_keys.count() // _BLOOM_KEYS_PER_BLOCK + 1
    hash_exprs = {
        "_block": F.pmod(F.xxhash64(key), F.lit(n_blocks)),
        "_bits": F.xxhash64(F.lit("bits"), key),
    }
    # A key sets one bit in each word of its block, chosen by six bits of its hash.
    bit_masks = {
        f"_word_{i}": F.expr(f"shiftleft(1L, int(shiftright(_bits, {6 * i}) & 63))")
        for i in range(_BLOOM_WORDS)
    }
    bloom = (
        parent_keys.withColumns(hash_exprs)
        .groupBy("_block")
        .agg(*(F.bit_or(mask).alias(word) for word, mask in bit_masks.items()))
    )
    has_unset_bit = any_true(
        F.col(word).bitwiseAND(mask) == 0 for word, mask in bit_masks.items()
    )
    is_absent = F.isnull("_word_0") | has_unset_bit

    def select_orphans(df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
        return (
            df.withColumns(hash_exprs)
            .join(bloom_filter, "_block", "left")
            .filter(is_absent)
        )

    child_keys = child.select(key).dropna()
    n_rows = F.count("*").alias("n_rows")
    if n_blocks * 8 * (_BLOOM_WORDS + 2) <= broadcast_limit(child.sparkSession):
        return select_orphans(child_keys, F.broadcast(bloom)).groupBy(key).agg(n_rows)
    return select_orphans(child_keys.groupBy(key).agg(n_rows), bloom).select(
        key, "n_rows"
    )


def estimate_conformity(
    df: DataFrame,
    key: str,
    defects: Mapping[str, Column],
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Estimate each column's share of defect-free rows from a random sample.

    Rows are sampled by a hash of their unique ``key``, so the sample does not depend on row order
    or partitioning. ``margin`` is at least four standard errors.
    """
    require_columns(df, key)
    sample_hash = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(2**32))
    n_sample = F.count("*")
    return aggregate_per_column(
        df.filter(sample_hash < fraction * 2**32),
        list(defects),
        lambda name: {
            "n_sample": n_sample,
            "estimate": F.try_divide(F.count_if(~defects[name]), n_sample),
            "margin": F.try_divide(F.lit(2.0), F.sqrt(n_sample)),
        },
    )


def _pad_missing_sketches(sketches: DataFrame, columns: Sequence[str]) -> DataFrame:
    placeholders = [{"column_name": name} for name in columns]
    return union_all(
        [
            sketches,
            literal_rows(sketches.sparkSession, placeholders, "column_name string"),
        ]
    )


def _partial_sketches(
    df: DataFrame, columns: Sequence[str], build_sketch: Callable[[str], Column]
) -> DataFrame:
    """Compute a ``sketch`` and its exact ``n_values`` per merge group and ``column_name``."""
    entries = [
        {
            "column_name": F.lit(name),
            "sketch": build_sketch(name),
            "n_values": F.count(missing_to_null(df, name)),
        }
        for name in columns
    ]
    return (
        df.withColumn("_merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_merge_group")
        .agg(
            F.array(*(F.struct(*alias_columns(entry)) for entry in entries)).alias(
                "entries"
            )
        )
        .select(F.inline("entries"))
    )

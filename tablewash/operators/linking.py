"""Record linkage by shared values or by an edit distance of one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.operators.graph import connected_components
from tablewash.operators.skew import lookup_join, materialize_unless_small
from tablewash.operators.totals import alias_columns
from tablewash.schema import require_columns
from tablewash.sources.scratch import IterationState, materialize

_INITIAL_SPLIT_PARTS = 3
_SUBSEQUENT_SPLIT_PARTS = 32


def cluster_by_shared_values(
    df: DataFrame, key: str, values: Sequence[Column]
) -> DataFrame:
    """Return each ``key`` with its ``cluster_id`` (the cluster's minimum key) and ``cluster_size``.

    Rows are linked if they share any of the non-null ``values``, and clustering is transitive.
    Each shared value is represented by its minimum key (its anchor), so only rows that bridge two
    values add edges to the graph, regardless of how many rows share a value.
    """
    require_columns(df, key)
    value_cols = [f"value_{i}" for i in range(len(values))]
    records = values_df = materialize(
        df.select(key, *alias_columns(dict(zip(value_cols, values))))
    )
    for name in value_cols:
        shared_values = (
            values_df.dropna(subset=name)
            .groupBy(name)
            .agg(F.min(key).alias(f"{name}_anchor"), F.count("*").alias("n"))
            .filter(F.col("n") > 1)
            .drop("n")
        )
        records = lookup_join(
            records,
            materialize_unless_small(shared_values),
            [name],
            keys_like=values_df,
        )
    anchor_cols = [f"{name}_anchor" for name in value_cols]
    records = materialize(
        records.select(key, F.least(key, *anchor_cols).alias("node"), *anchor_cols)
    )
    edges = records.select("node", F.explode(F.array(*anchor_cols))).dropna()
    clustered = lookup_join(records, connected_components(edges), ["node"])
    clustered = clustered.select(
        key, F.coalesce("component", "node").alias("cluster_id")
    )
    non_root_counts = (
        clustered.filter(F.col(key) != F.col("cluster_id"))
        .groupBy("cluster_id")
        .count()
    )
    size = (F.coalesce("count", F.lit(0)) + 1).alias("cluster_size")
    return lookup_join(
        clustered, materialize_unless_small(non_root_counts), ["cluster_id"]
    ).select(key, "cluster_id", size)


def find_one_edit_pairs(df: DataFrame, key: str, text: Column) -> DataFrame:
    """Return all pairs of distinct strings with a Levenshtein distance of one.

    Each string is identified by its minimum key. The output columns are ``low_key``, ``high_key``,
    ``low_text`` and ``high_text``.

    Matching strings are equal outside a single position. Each string first gets blocking keys that
    mask out a third of it, and only masked ranges (gaps) whose key is shared are split further. All
    strings that share a final blocking key are one edit apart, barring hash collisions, so the join
    produces no extra candidates and block sizes need no cap.
    """
    require_columns(df, key)
    distinct_texts = materialize(
        df.select(key, text.alias("text"))
        .dropna(subset="text")
        .groupBy("text")
        .agg(F.min(key).alias("key"))
    )
    # `length` refers to the longer string in a pair: either this string's length or one more.
    lengths = F.explode(F.array(F.length("text"), F.length("text") + 1))
    initial_gaps = distinct_texts.withColumn("length", lengths).selectExpr(
        "*", "0 AS start", "length AS stop"
    )
    is_wide = F.col("stop") - F.col("start") > _SUBSEQUENT_SPLIT_PARTS
    state = IterationState()
    gaps, n_wide = state.save(
        _filter_shared_masks(_split_gaps(initial_gaps, _INITIAL_SPLIT_PARTS)), is_wide
    )
    while n_wide:
        refined_gaps = _filter_shared_masks(
            _split_gaps(gaps.filter(is_wide), _SUBSEQUENT_SPLIT_PARTS)
        )
        gaps, n_wide = state.save(
            gaps.filter(~is_wide).unionByName(refined_gaps), is_wide
        )

    variants = _split_gaps(gaps, _SUBSEQUENT_SPLIT_PARTS).select("mask", "key", "text")
    low_df = variants.toDF("mask", "low_key", "low_text")
    high_df = variants.toDF("mask", "high_key", "high_text")
    is_one_edit_apart = F.levenshtein("low_text", "high_text", 1) == 1
    # Spark's size estimate ignores the explode, so force a sort-merge join to prevent a broadcast.
    return (
        low_df.join(high_df.hint("merge"), "mask")
        .filter((F.col("low_key") < F.col("high_key")) & is_one_edit_apart)
        .select("low_key", "high_key", "low_text", "high_text")
        .distinct()
    )


def _split_gaps(gaps: DataFrame, max_parts: int) -> DataFrame:
    """Split each gap into subranges and hash the text outside each one as its ``mask``."""
    return (
        gaps.selectExpr("*", f"least(stop - start, {max_parts}L) AS n_parts")
        .filter("n_parts > 0")
        .selectExpr("*", "explode(sequence(0, n_parts - 1)) AS part")
        .selectExpr(
            "key",
            "text",
            "length",
            "int(start + (stop - start) * part div n_parts) AS start",
            "int(start + (stop - start) * (part + 1) div n_parts) AS stop",
        )
        .selectExpr(
            "*",
            "xxhash64(length, left(text, start), right(text, length - stop)) AS mask",
        )
    )


def _filter_shared_masks(gaps: DataFrame) -> DataFrame:
    shared_masks = gaps.groupBy("mask").count().filter("count > 1").select("mask")
    return lookup_join(
        gaps, materialize_unless_small(shared_masks), ["mask"], "left_semi"
    )

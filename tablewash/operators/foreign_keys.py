"""Check and enforce foreign keys. A null key has no parent, and joins never duplicate child rows.

The child table is usually the largest, so its rows are shuffled only as a last resort. A small
parent is broadcast. For a large parent, the orphan keys are first computed from the key column
alone, and the child rows are then joined against that typically small set.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.operators.skew import is_broadcastable, lookup_join
from tablewash.operators.totals import alias_columns, share, sum_or_zero, union_all
from tablewash.schema import column_family, require_columns
from tablewash.sources.scratch import materialize


def find_orphans(
    child: DataFrame, key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return the child rows that have no matching parent."""
    parent_keys = _parent_keys(child, key, parent, parent_key)
    if is_broadcastable(parent_keys):
        return lookup_join(child, parent_keys, [key], "left_anti")
    return lookup_join(
        child,
        _distinct_orphan_keys(child, [key], parent_keys),
        [key],
        "left_semi",
        null_safe=True,
    )


def remove_orphans(
    child: DataFrame, key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return the child rows that have a matching parent."""
    parent_keys = _parent_keys(child, key, parent, parent_key)
    if is_broadcastable(parent_keys):
        return lookup_join(child, parent_keys, [key], "left_semi")
    return lookup_join(
        child,
        _distinct_orphan_keys(child, [key], parent_keys),
        [key],
        "left_anti",
        null_safe=True,
    )


def mark_orphans(
    child: DataFrame, key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Add an ``is_orphan`` column that is true for child rows with no matching parent."""
    return flag_orphan_keys(child, {"is_orphan": key}, parent, parent_key)


def flag_orphan_keys(
    child: DataFrame,
    flags: Mapping[str, str],
    parent: DataFrame,
    parent_key: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add an orphan flag for each of several foreign key columns of the same type.

    ``flags`` maps each flag name to its key column. ``keys_like`` is a cheaper DataFrame containing
    all the keys of ``child`` with a similar distribution. Passing it avoids recomputing ``child``
    just for its keys.
    """
    key_columns = list(flags.values())
    require_columns(child, *key_columns)
    parent_keys = _parent_keys(child, key_columns[0], parent, parent_key)
    if is_broadcastable(parent_keys):
        has_parent = {
            flag: F.col(key).isin(F.broadcast(parent_keys))
            for flag, key in flags.items()
        }
        return child.withColumns(
            {flag: ~expr.eqNullSafe(True) for flag, expr in has_parent.items()}
        )

    keys_like = child if keys_like is None else keys_like
    orphan_keys = _distinct_orphan_keys(keys_like, key_columns, parent_keys)
    flagged = child
    for flag, key in flags.items():
        orphan_lookup = orphan_keys.toDF(key).withColumn(flag, F.lit(True))
        flagged = lookup_join(flagged, orphan_lookup, [key], keys_like=keys_like)
        flagged = flagged.withColumn(flag, F.isnull(key) | F.isnotnull(flag))
    return flagged


def count_orphans(
    child: DataFrame, key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return a single row with the ``orphans`` count. At most, per-key counts are shuffled."""
    parent_keys = _parent_keys(child, key, parent, parent_key)
    if is_broadcastable(parent_keys):
        return lookup_join(child, parent_keys, [key], "left_anti").agg(
            F.count("*").alias("orphans")
        )
    # Avoid an anti join: Spark may push it below the aggregate and shuffle every row of a hot key.
    counts = (
        child.groupBy(key)
        .count()
        .join(parent_keys.withColumn("found", F.lit(True)), key, "left")
    )
    return counts.filter(F.isnull("found")).agg(sum_or_zero("count").alias("orphans"))


def check_foreign_keys(
    children: Mapping[tuple[str, str], DataFrame], parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return one report row for each ``(table name, column)`` that references ``parent``.

    All foreign keys are checked with a single shuffle of per-key counts.
    """
    require_columns(parent, parent_key)
    tagged_keys = [
        parent.select(F.col(parent_key).alias("key"), F.lit(-1).alias("side"))
    ]
    for index, ((_, column), child) in enumerate(children.items()):
        require_columns(child, column)
        tagged_keys.append(
            child.select(F.col(column).alias("key"), F.lit(index).alias("side"))
        )
    key_counts = (
        union_all(tagged_keys)
        .groupBy("key")
        .agg(
            F.count_if(F.col("side") == -1).alias("parents"),
            *(
                F.count_if(F.col("side") == index).alias(f"uses_{index}")
                for index in range(len(children))
            ),
        )
    )

    is_null = F.isnull("key")
    n_parents = F.col("parents")
    reports = []
    for index, (table, column) in enumerate(children):
        n_refs = F.col(f"uses_{index}")
        is_dangling = ~is_null & (n_parents == 0) & (n_refs > 0)
        report = {
            "table_name": F.lit(table),
            "column_name": F.lit(column),
            "n_rows": sum_or_zero(n_refs),
            "n_null": sum_or_zero(F.when(is_null, n_refs)),
            "n_dangling": sum_or_zero(F.when(is_dangling, n_refs)),
            "n_missing_keys": F.count_if(is_dangling),
            "n_unused_parents": sum_or_zero(F.when(is_null | (n_refs == 0), n_parents)),
            "valid_share": share(
                sum_or_zero(F.when(~is_null & ~is_dangling, n_refs)),
                sum_or_zero(n_refs),
            ),
        }
        reports.append(F.struct(*alias_columns(report)))
    return key_counts.agg(F.array(*reports).alias("reports")).select(
        F.inline("reports")
    )


def _distinct_orphan_keys(
    child: DataFrame, key_columns: Sequence[str], parent_keys: DataFrame
) -> DataFrame:
    """Return the distinct values of ``key_columns`` that have no parent, including null."""
    child_keys = child.select(
        F.explode(F.array(*key_columns)).alias(key_columns[0])
    ).distinct()
    return materialize(child_keys.join(parent_keys, key_columns[0], "left_anti"))


def _parent_keys(
    child: DataFrame, key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    child_is_string = column_family(child, key) == "str"
    parent_is_string = column_family(parent, parent_key) == "str"
    key_expr = F.col(parent_key)
    if child_is_string != parent_is_string:
        # Spark would otherwise implicitly cast the string side and fail on any malformed value.
        key_expr = key_expr.try_cast(child.schema[key].dataType)
    return parent.select(key_expr.alias(key))

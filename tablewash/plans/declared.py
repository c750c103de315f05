"""Clean related tables using declarative, order-independent rules.

A row is removed for the first applicable reason in ``REASONS``. A row is an orphan if any of its
foreign keys is null or matches no valid parent row, so removals cascade through foreign keys.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.functions.missing import is_missing
from tablewash.functions.numbers import as_double
from tablewash.operators.duplicates import deduplicate_with_counts
from tablewash.operators.foreign_keys import flag_orphan_keys
from tablewash.operators.graph import resolve_roots
from tablewash.operators.nulls import fill_nulls
from tablewash.operators.outliers import Range
from tablewash.operators.skew import lookup_join
from tablewash.operators.totals import (
    any_true,
    count_true,
    conditional_counts,
    sum_or_zero,
)
from tablewash.quality import Tables
from tablewash.schema import column_type, require_columns, require_numeric
from tablewash.session import run_concurrently
from tablewash.sources.scratch import IterationState, materialize

REASONS = ("duplicate", "incomplete", "outlier", "orphan")


@dataclass(frozen=True)
class TableRules:
    """Constraints on a table's rows, and ``defaults`` for filling missing values in valid rows.

    ``references`` maps each foreign key column to its parent table and column. Missing values do
    not violate range constraints.
    """

    required: Sequence[str] = ()
    ranges: Mapping[str, Range] = field(default_factory=dict)
    defaults: Mapping[str, Any] = field(default_factory=dict)
    references: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @classmethod
    def from_json(cls, config: Mapping[str, Any]) -> "TableRules":
        """Build rules from parsed JSON, where a range is an object with ``low``, ``high`` or both."""
        try:
            ranges = {
                name: Range(**bounds)
                for name, bounds in config.get("ranges", {}).items()
            }
            return cls(**{**config, "ranges": ranges})
        except TypeError as error:
            raise ValueError(f"malformed rules: {error}") from error


def validate_rules(tables: Tables, rules: Mapping[str, TableRules]) -> None:
    """Raise ``ValueError`` for an unknown table or column, or a default of the wrong type."""
    for table, table_rules in rules.items():
        rule_columns = [
            (table, name) for name in (*table_rules.required, *table_rules.references)
        ]
        for name, column in [
            (table, None),
            *rule_columns,
            *table_rules.references.values(),
        ]:
            if name not in tables:
                raise ValueError(
                    f"unknown table {name!r}; the tables are {', '.join(tables)}"
                )
            require_columns(tables[name], *([] if column is None else [column]))
        require_numeric(tables[table], *table_rules.ranges)
        fill_nulls(tables[table], table_rules.defaults)


def evaluate_tables(tables: Tables, rules: Mapping[str, TableRules]) -> Tables:
    """Each table's distinct rows, with their ``_copies`` and any ``_reason`` to remove them.

    Parents are judged before their children, so a table takes one pass. Only tables that refer to
    themselves or each other are gone over again, until no further row falls. A chain within one
    table, such as a hierarchy or a list of versions, falls at once however long it is.
    """
    validate_rules(tables, rules)
    evaluated = _apply_local_rules_to_all(tables, rules)
    parents = {
        name: {table for table, _ in table_rules.references.values()}
        for name, table_rules in rules.items()
    }
    states = {name: IterationState() for name in rules}
    valid_counts = {}

    def evaluate_table(name: str) -> tuple[DataFrame, int]:
        df = evaluated[name]
        if name in valid_counts:
            for column, (parent, key) in rules[name].references.items():
                df = (
                    _flag_self_reference_orphans(df, column, key)
                    if parent == name
                    else df
                )
        flagged_df = _with_orphans(name, evaluated | {name: df}, rules, tables[name])
        return states[name].save(flagged_df, F.isnull("_reason"))

    pending = set(rules)
    while pending:
        ready = sorted(name for name in pending if not parents[name] & pending) or [
            min(pending)
        ]
        pending -= set(ready)
        spark = tables[ready[0]].sparkSession
        for name, (saved_df, n_valid) in zip(
            ready, run_concurrently(spark, evaluate_table, ready)
        ):
            if n_valid != valid_counts.get(name):
                pending |= {child for child in rules if name in parents[child]}
            evaluated[name], valid_counts[name] = saved_df, n_valid
    return evaluated


def get_cleaned_rows(judged: DataFrame, rules: TableRules) -> DataFrame:
    """Return the valid, deduplicated rows with missing values filled from the defaults."""
    return fill_nulls(
        judged.filter(F.isnull("_reason")).drop("_copies", "_reason"), rules.defaults
    )


def count_outcomes(judged: DataFrame, rules: TableRules) -> DataFrame:
    """Summarize the cleaning results in a single row.

    Includes ``rows_in``, removal counts by reason, ``rows_out``, ``n_filled`` and ``n_unchanged``.
    """
    is_valid = F.isnull("_reason")
    n_missing = count_true(is_missing(judged, c) for c in rules.defaults)
    removal_conditions = {
        f"n_{reason}": F.col("_reason") == reason for reason in REASONS[1:]
    }
    return judged.agg(
        sum_or_zero("_copies").alias("rows_in"),
        sum_or_zero(F.col("_copies") - 1).alias("n_duplicate"),
        *conditional_counts(
            {
                **removal_conditions,
                "rows_out": is_valid,
                "n_unchanged": is_valid & (n_missing == 0),
            }
        ),
        sum_or_zero(F.when(is_valid, n_missing)).alias("n_filled"),
    )


def count_issues(
    tables: Tables, rules: Mapping[str, TableRules]
) -> dict[str, DataFrame]:
    """Return one row per table with violation counts by rule type, without cascading removals."""
    evaluated = _apply_local_rules_to_all(tables, rules)
    unfiltered = {
        name: df.withColumn("_reason", F.lit(None)) for name, df in tables.items()
    }
    flagged = {
        name: _with_orphans(
            name, unfiltered | {name: evaluated[name]}, rules, tables[name]
        )
        for name in rules
    }
    outcomes = {
        name: count_outcomes(flagged[name], table_rules)
        for name, table_rules in rules.items()
    }
    return {
        name: df.select([f"n_{reason}" for reason in REASONS])
        for name, df in outcomes.items()
    }


def _apply_local_rules_to_all(
    tables: Tables, rules: Mapping[str, TableRules]
) -> Tables:
    if not rules:
        return {}
    spark = tables[min(rules)].sparkSession
    evaluated_dfs = run_concurrently(
        spark, lambda name: _apply_local_rules(tables[name], rules[name]), rules
    )
    return dict(zip(rules, evaluated_dfs))


def _apply_local_rules(df: DataFrame, rules: TableRules) -> DataFrame:
    """Deduplicate rows, treating null and NaN as equal, and check required columns and ranges."""
    is_incomplete = any_true(is_missing(df, name) for name in rules.required)
    is_outlier = any_true(
        r.excludes(as_double(df, name)) for name, r in rules.ranges.items()
    )
    reason = F.when(is_incomplete, "incomplete").when(is_outlier, "outlier")
    return deduplicate_with_counts(df).select(
        *df.columns, "_copies", reason.alias("_reason")
    )


def _with_orphans(
    name: str, judged: Tables, rules: Mapping[str, TableRules], raw: DataFrame
) -> DataFrame:
    """Flag a table's orphan rows, reading join keys from ``raw`` to avoid recomputing the table."""
    df = judged[name]
    for column, (parent, key) in rules[name].references.items():
        valid_parents_df = judged[parent].filter(F.isnull("_reason"))
        df = _with_orphan_reason(
            flag_orphan_keys(
                df, {"_dangles": column}, valid_parents_df, key, keys_like=raw
            )
        )
    return df


def _flag_self_reference_orphans(rows: DataFrame, column: str, key: str) -> DataFrame:
    """Flag rows as orphans if their self-referencing foreign key chain does not end at a valid row.

    A chain is traversed only while all valid rows for each key reference the same parent.
    """
    valid_df = rows.filter(F.isnull("_reason"))
    parent_key = F.col(column).try_cast(column_type(rows, key))
    grouped_by_key = valid_df.groupBy(F.col(key).alias("node"))
    edges_df = grouped_by_key.agg(
        F.min(parent_key).alias("parent"), F.max(parent_key).alias("other")
    )
    roots_df = resolve_roots(
        edges_df.filter("parent = other AND parent != node").drop("other")
    )
    orphan_nodes_df = flag_orphan_keys(
        roots_df, {"_dangles": "root"}, valid_df, key
    ).filter("_dangles")
    orphan_keys_df = materialize(
        orphan_nodes_df.select(F.col("node").alias(key), "_dangles")
    )
    return _with_orphan_reason(lookup_join(rows, orphan_keys_df, [key]))


def _with_orphan_reason(flagged_df: DataFrame) -> DataFrame:
    reason = F.coalesce("_reason", F.when(F.col("_dangles"), "orphan"))
    return flagged_df.withColumn("_reason", reason).drop("_dangles")

"""A job that cleans user-supplied tables using declarative rules."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tablewash.operators.totals import collect_counts, literal_rows
from tablewash.plans import declared
from tablewash.sources.catalog import load_tables_unchecked
from tablewash.sources.output import JobOutput

# Rules for the wholesale dataset, which also serve as an example for other datasets.
WHOLESALE_RULES = {
    "customer": {
        "ranges": {"c_acctbal": {"high": 9000}},
        "defaults": {"c_mktsegment": "Unknown"},
    },
    "supplier": {"ranges": {"s_acctbal": {"high": 9000}}},
    "part": {},
    "orders": {
        "required": ["o_totalprice"],
        "references": {"o_custkey": ["customer", "c_custkey"]},
    },
    "lineitem": {
        "required": ["l_quantity"],
        "defaults": {"l_discount": 0},
        "references": {
            "l_orderkey": ["orders", "o_orderkey"],
            "l_partkey": ["part", "p_partkey"],
            "l_suppkey": ["supplier", "s_suppkey"],
        },
    },
}


def clean_custom_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: Mapping[str, Mapping[str, Any]] = WHOLESALE_RULES,
) -> DataFrame:
    """Clean related tables using declarative rules, cascading deletes through foreign keys.

    Return per-table counts of dropped rows by reason and of filled cells. ``score`` is the
    fraction of rows kept unchanged. The report also lists issues remaining in the output tables,
    such as duplicates introduced by filling missing values.
    """
    output = JobOutput(spark, output_dir, "clean_custom_dataset")
    parsed_rules = {
        name: declared.TableRules.from_json(config) for name, config in rules.items()
    }
    validated_tables = declared.evaluate_tables(
        load_tables_unchecked(spark, input_dir, rules), parsed_rules
    )
    written_tables = output.write_all(
        {
            name: declared.get_cleaned_rows(validated_tables[name], parsed_rules[name])
            for name in rules
        }
    )
    outcomes = collect_counts(
        [
            (name, declared.count_outcomes(validated_tables[name], parsed_rules[name]))
            for name in rules
        ]
    )
    rows = [
        {
            "table_name": name,
            **counts,
            "score": (
                counts["n_unchanged"] / counts["rows_in"] if counts["rows_in"] else 1.0
            ),
        }
        for name, counts in outcomes.items()
    ]
    issues = collect_counts(
        list(declared.count_issues(written_tables, parsed_rules).items())
    )
    output.publish(tables=rows, issues_remaining=issues)
    schema = (
        "table_name string, rows_in bigint, n_duplicate bigint, n_incomplete bigint, "
        "n_outlier bigint, n_orphan bigint, rows_out bigint, n_filled bigint, score double"
    )
    return literal_rows(spark, rows, schema)

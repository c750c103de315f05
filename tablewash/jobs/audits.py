"""Per-step audits and before-and-after scores for each dataset's standard cleaning recipe."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tablewash.datasets import DATASETS
from tablewash.jobs.cleaning import score_contact_steps, trace_contact_cleaning
from tablewash.operators.totals import collect_counts, literal_rows
from tablewash.plans.audit import audit_recipe
from tablewash.plans.recipes import apply_recipe
from tablewash.plans.steps import standard_recipe
from tablewash.plans.trace import group_counts_by_step
from tablewash.sources.catalog import load_table, load_declared_tables
from tablewash.sources.output import JobOutput

_CONTACT_SCORES_SCHEMA = (
    "uniqueness_score double, date_score double, phone_score double, score double"
)
_INTEGRITY_SCORES_SCHEMA = (
    "type_score double, reference_score double, outlier_score double, currency_score double, "
    "score double"
)


def audit_people_cleaning(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report filled cells, remaining missing values and score per ``people`` imputation step."""
    output = JobOutput(spark, output_dir, "audit_people_cleaning")
    records = [
        r | {"n_rows": r["people_rows"]}
        for r in _audit_dataset(spark, input_dir, "nulls")
    ]
    schema = (
        "step int, column_name string, n_rows bigint, affected bigint, issues_remaining bigint, "
        "score double"
    )
    return _publish(output, records, schema)


def audit_contact_cleaning(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report duplicates, invalid formats, remaining issues and score per contact cleaning step.

    The output table also includes the uniqueness, date and phone scores.
    """
    output = JobOutput(spark, output_dir, "audit_contact_cleaning")
    trace = trace_contact_cleaning(load_table(spark, input_dir, "contacts"))
    records = score_contact_steps(group_counts_by_step(trace.totals().first().asDict()))
    schema = (
        "step int, n_rows bigint, affected bigint, exact_dups bigint, near_dups bigint, "
        f"bad_dates bigint, bad_phones bigint, issues_remaining bigint, {_CONTACT_SCORES_SCHEMA}"
    )
    audit = _publish(output, records, schema)
    return audit.drop("uniqueness_score", "date_score", "phone_score")


def audit_integrity_repair(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report orphans, outliers, non-USD rows and all scores per integrity repair step.

    The output table also includes each step's action, column and affected row count.
    """
    output = JobOutput(spark, output_dir, "audit_integrity_repair")
    records = [
        record
        | {"n_orders": record["shop_orders_rows"], "non_usd": record["off_currency"]}
        for record in _audit_dataset(spark, input_dir, "integrity")
    ]
    schema = (
        "step int, action_type string, column_name string, affected bigint, n_orders bigint, "
        "orphans bigint, outliers bigint, non_usd bigint, issues_remaining bigint, "
        + _INTEGRITY_SCORES_SCHEMA
    )
    audit = _publish(output, records, schema)
    return audit.drop("action_type", "column_name", "affected")


def count_issues(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the remaining data quality issues in each dataset."""
    specs = {name: dataset.spec for name, dataset in DATASETS.items()}
    counts = collect_counts(
        [
            (name, probe)
            for name, spec in specs.items()
            for probe in spec.probes(
                load_declared_tables(spark, input_dir, spec.tables)
            )
        ]
    )
    rows = [
        {"dataset": name, "n_issues": s.issues(counts[name])}
        for name, s in specs.items()
    ]
    return literal_rows(spark, rows, "dataset string, n_issues bigint")


def score_completeness(
    spark: SparkSession, input_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Score ``people`` before and after cleaning, using ``cleaned_dir`` or the standard recipe."""
    return _compare_scores(spark, input_dir, cleaned_dir, "nulls", "score double")


def score_standardization(
    spark: SparkSession, input_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Score contacts before and after cleaning, using ``cleaned_dir`` or the standard recipe."""
    return _compare_scores(
        spark, input_dir, cleaned_dir, "duplicates", _CONTACT_SCORES_SCHEMA
    )


def score_integrity(
    spark: SparkSession, input_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Score shop tables before and after repair, using ``cleaned_dir`` or the standard recipe."""
    return _compare_scores(
        spark, input_dir, cleaned_dir, "integrity", _INTEGRITY_SCORES_SCHEMA
    )


def _audit_dataset(
    spark: SparkSession, input_dir: str, dataset_name: str
) -> list[dict[str, Any]]:
    spec = DATASETS[dataset_name].spec
    tables = DATASETS[dataset_name].load(spark, input_dir)
    return audit_recipe(spec, tables, standard_recipe(spec, tables))


def _publish(
    output: JobOutput, records: Sequence[dict[str, Any]], schema: str
) -> DataFrame:
    output.write("audit", literal_rows(output.folder.spark, records, schema))
    output.publish(baseline=records[0], result=records[-1])
    return output.read("audit")


def _compare_scores(
    spark: SparkSession,
    input_dir: str,
    cleaned_dir: str | None,
    dataset_name: str,
    scores_schema: str,
) -> DataFrame:
    spec = DATASETS[dataset_name].spec
    raw_tables = DATASETS[dataset_name].load(spark, input_dir)
    if cleaned_dir:
        cleaned_tables = load_declared_tables(spark, cleaned_dir, spec.tables)
    else:
        cleaned_tables = apply_recipe(
            spec, raw_tables, standard_recipe(spec, raw_tables)
        )
    before, after = spec.compare(raw_tables, cleaned_tables)
    rows = [{"stage": "before", **before}, {"stage": "after", **after}]
    return literal_rows(
        spark, rows, f"stage string, issues_remaining bigint, {scores_schema}"
    )

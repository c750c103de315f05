"""Standard cleaning jobs that read each dataset and write cleaned tables and a quality report.

Each job scans its main table once, collecting data quality metrics during the write.
"""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.datasets import CONTACT_COLUMNS, CONTACTS_SPEC, PEOPLE_SPEC, SHOP_SPEC
from tablewash.operators import duplicates, normalize, nulls
from tablewash.operators.fixes import fix_outliers, find_rejected_fixes
from tablewash.operators.foreign_keys import count_orphans, mark_orphans
from tablewash.operators.totals import Counts, watch
from tablewash.plans.steps import Repair
from tablewash.plans.trace import Trace, group_counts_by_step
from tablewash.quality import Completeness, defect_free_ratio
from tablewash.sources.catalog import load_table, load_declared_tables
from tablewash.sources.output import JobOutput


def clean_people(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    defaults: Mapping[str, Any] = PEOPLE_SPEC.defaults,
) -> DataFrame:
    """Fill missing values in ``people`` with column defaults, then write and score the result."""
    output = JobOutput(spark, output_dir, "clean_people")
    people = load_table(spark, input_dir, "people")
    spec = Completeness("people", defaults)
    checks = spec.row_checks("people", people)
    trace = Trace(people).note(0, n_rows=F.lit(1), **checks)
    trace = Trace(nulls.fill_nulls(trace.df, defaults)).note(1, **checks)

    before, after = _write_with_metrics(output, "people", trace).values()
    output.publish(
        rows_in=before["n_rows"],
        rows_out=before["n_rows"],
        baseline=before,
        steps={
            f"fill {name}": {
                "missing": n_missing,
                "default": defaults[name],
                "cells_filled": n_missing - spec.gaps(after).get(name, 0),
            }
            for name, n_missing in spec.gaps(before).items()
        },
        result=spec.assess(after, before),
    )
    return output.read("people")


def clean_contacts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove exact and same-email duplicates, normalize dates and phones, then write and score."""
    output = JobOutput(spark, output_dir, "clean_contacts")
    trace = trace_contact_cleaning(load_table(spark, input_dir, "contacts"))
    raw, exact, near, dates, phones = score_contact_steps(
        _write_with_metrics(output, "contacts", trace)
    )
    output.publish(
        rows_in=raw["n_rows"],
        rows_out=phones["n_rows"],
        baseline=raw,
        steps={
            "drop exact duplicates": {"rows_removed": exact["affected"]},
            "drop same-email duplicates": {"rows_removed": near["affected"]},
            "normalize dates": {
                "read": dates["read"],
                "not_read": dates["n_rows"] - dates["read"],
            },
            "normalize phones": {"changed": phones["affected"]},
        },
        result=phones,
    )
    return output.read("contacts").select(CONTACT_COLUMNS)


def repair_customers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast ages to integers, apply manual fixes, convert balances to USD, then write and score.

    Fixes that match no row or column are written to ``rejected_fixes`` with a rejection reason.
    """
    output = JobOutput(spark, output_dir, "repair_customers")
    tables = load_declared_tables(
        spark, input_dir, ["shop_customers", "customer_fixes"]
    )
    customers, fixes = tables.values()
    fixable_cols = list(SHOP_SPEC.ranges)
    repairs = {
        "cast age": Repair(partial(normalize.cast_int, column="age"), ("age",)),
        "apply fixes": Repair(
            lambda df: fix_outliers(df, "id", fixable_cols, fixes), tuple(fixable_cols)
        ),
        "convert to dollars": Repair(
            SHOP_SPEC.convert_currency, ("balance", "currency")
        ),
    }
    trace = Trace(customers).note(
        0, **SHOP_SPEC.row_checks(SHOP_SPEC.parent, customers)
    )
    for step, repair in enumerate(repairs.values(), start=1):
        trace = trace.rewrite(step, repair)
    trace = trace.note(
        len(repairs) + 1, **SHOP_SPEC.row_checks(SHOP_SPEC.parent, trace.df)
    )
    repaired_df, repaired_obs = trace.watch()
    rejected_df, rejected_obs = watch(
        find_rejected_fixes(fixes, customers, "id", fixable_cols)
    )

    output.write_all({"shop_customers": repaired_df, "rejected_fixes": rejected_df})
    before, *step_counts, after = group_counts_by_step(repaired_obs.get).values()
    output.publish(
        rows_in=before["n_parents"],
        rows_out=after["n_parents"],
        baseline=before | SHOP_SPEC.type_checks(tables),
        steps=dict(zip(repairs, step_counts)),
        fixes_rejected=rejected_obs.get["n_rows"],
        result={
            **after,
            **SHOP_SPEC.type_checks({SHOP_SPEC.parent: repaired_df}),
            "issues_remaining": SHOP_SPEC.outliers(after) + after["off_currency"],
            **SHOP_SPEC.parent_scores(after, before),
        },
    )
    return output.read("shop_customers")


def repair_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse price strings, drop orders with no matching customer, then write and score."""
    output = JobOutput(spark, output_dir, "repair_orders")
    customers, orders = load_declared_tables(
        spark, input_dir, SHOP_SPEC.tables
    ).values()
    is_orphan = F.col("is_orphan")
    flagged_df = mark_orphans(orders, "customer_id", customers, "id")
    flagged_df, input_obs = watch(flagged_df, orphans=is_orphan)
    valid_df, output_obs = watch(
        flagged_df.filter(~is_orphan), priced=F.isnotnull("price")
    )
    repaired_df = normalize.parse_money(
        valid_df.drop("is_orphan"), "price", SHOP_SPEC.money_mode
    )

    written_df = output.write("shop_orders", repaired_df)
    orphan_counts = count_orphans(written_df, "customer_id", customers, "id").first()
    before = input_obs.get
    after = output_obs.get | orphan_counts.asDict()
    n_priced = after.pop("priced")
    output.publish(
        rows_in=before["n_rows"],
        rows_out=after["n_rows"],
        baseline=before | SHOP_SPEC.type_checks({SHOP_SPEC.child: orders}),
        steps={
            "remove orphans": {"rows_removed": before["n_rows"] - after["n_rows"]},
            "cast price": {"affected": n_priced},
        },
        result={
            **after,
            **SHOP_SPEC.type_checks({SHOP_SPEC.child: repaired_df}),
            "reference_score": defect_free_ratio(after["orphans"], before["orphans"]),
        },
    )
    output_cols = ["order_id", "customer_id", "product", "price", "quantity"]
    return output.read("shop_orders").select(output_cols)


def trace_contact_cleaning(contacts: DataFrame) -> Trace:
    """Return a trace of the cleaned contacts with counters for the input and all four steps.

    Each retained row accumulates the counters of its dropped duplicates, so cleaning and metric
    collection together take one scan and two shuffles.
    """
    checks = CONTACTS_SPEC.row_checks("contacts", contacts)
    trace = Trace(contacts).note(0, **checks)
    exact_deduped_df = duplicates.dedup_exact(
        trace.df, "id", CONTACTS_SPEC.compared, **trace.sums()
    )
    trace = Trace(exact_deduped_df).note(1, **checks)
    email_deduped_df = duplicates.dedup_casefold(
        trace.df, "id", "email", **trace.sums()
    )
    trace = Trace(email_deduped_df).note(2, **checks)
    normalize_dates = partial(
        normalize.normalize_dates, column="join_date", flag="read"
    )
    trace = trace.rewrite(3, Repair(normalize_dates, ("join_date",))).note(
        3, read=F.col("read"), **checks
    )
    normalize_phones = partial(normalize.normalize_phones, column="phone")
    return (
        Trace(trace.df.drop("read"))
        .rewrite(4, Repair(normalize_phones, ("phone",)))
        .note(4, **checks)
    )


def score_contact_steps(counts_by_step: dict[int, Counts]) -> list[dict[str, Any]]:
    """Score each step from the aggregated counters of ``trace_contact_cleaning``.

    A step's duplicate counts are the rows that the two deduplication steps have yet to remove.
    """
    row_counts = [counts_by_step[step]["n_rows"] for step in sorted(counts_by_step)]
    step_metrics = [
        {
            "step": step,
            "affected": row_counts[max(step - 1, 0)] - n_rows,
            "exact_dups": max(n_rows - row_counts[1], 0),
            "near_dups": n_rows - row_counts[2],
            **counts_by_step[step],
        }
        for step, n_rows in enumerate(row_counts)
    ]
    return [CONTACTS_SPEC.assess(metrics, step_metrics[0]) for metrics in step_metrics]


def _write_with_metrics(
    output: JobOutput, table_name: str, trace: Trace
) -> dict[int, Counts]:
    df, observation = trace.watch()
    output.write(table_name, df)
    return group_counts_by_step(observation.get)

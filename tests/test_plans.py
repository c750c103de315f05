"""Physical plan properties that determine whether a job scales to large tables."""

import pytest

from tablewash.cli import find_jobs
from tablewash.jobs.cleaning import trace_contact_cleaning
from tablewash.sources.catalog import load_table
from tests.support import get_physical_plan

JOBS = find_jobs()

EXPECTED_SHUFFLE_COUNTS = {
    "compare_outliers_after_conversion": 0,
    "find_invalid_dates": 0,
    "find_null_cells": 0,
    "flag_outliers": 0,
    "inject_format_noise": 0,
    "normalize_phones": 0,
    "preview_rows": 0,
    "build_golden_contacts": 1,
    "cast_columns": 1,
    "flag_by_rule": 1,
    "normalize_then_dedup": 1,
    "parse_money": 1,
    "profile_nulls": 1,
    "find_duplicate_keys": 2,
    "profile_formats": 3,
}


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_plan_has_one_scan_expected_shuffles_and_no_expensive_operators(
    spark, small_dir, name
):
    plan = get_physical_plan(JOBS[name](spark, small_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == EXPECTED_SHUFFLE_COUNTS[name]
    assert not any(
        node in plan for node in ("Python", "Window", "Cartesian", "NestedLoop")
    )


def test_contact_cleaning_and_metrics_share_one_scan(spark, small_dir):
    plan = get_physical_plan(
        trace_contact_cleaning(load_table(spark, small_dir, "contacts")).df
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(JOBS["find_off_domain"](spark, small_dir))
    assert "PushedFilters: [Or(IsNull(currency),Not(EqualTo(currency,USD)))]" in plan
    assert "ReadSchema: struct<id:bigint,currency:string>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "alert_daily_defects",
        "approx_orphan_screen",
        "baseline_integrity",
        "fill_from_history",
        "flag_price_outliers",
        "learn_salary_outliers",
        "mark_duplicates",
        "reconcile_order_totals",
        "remove_orphans",
        "report_fix_outcomes",
    ],
)
def test_no_forced_broadcast_of_unbounded_data(spark, small_dir, no_broadcast, name):
    plan = get_physical_plan(JOBS[name](spark, small_dir))
    assert not any(node in plan for node in ("Broadcast", "Cartesian", "Python"))

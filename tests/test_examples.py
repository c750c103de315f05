"""Job tests on small synthetic inputs, with expected results derived by hand from each spec."""

from datetime import date, datetime, timedelta

import pytest

from tablewash.cli import find_jobs
from tablewash.sources.catalog import SCHEMAS
from tests.support import (
    INF,
    LINE_ITEM_MEASURES_DDL,
    NAN,
    assert_same_rows,
    write_tables,
)

JOBS = find_jobs()
START_TIME = datetime(2025, 1, 1)


def at(hours):
    return START_TIME + timedelta(hours=hours)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on tables given as a space-separated header plus rows; omitted columns are null."""

    def run_job(job_name, **tables):
        for table, (header, *rows) in tables.items():
            schema_ddl = SCHEMAS[table] + (
                LINE_ITEM_MEASURES_DDL if table == "lineitem" else ""
            )
            columns = [field.split()[0] for field in schema_ddl.split(", ")]
            records = [dict(zip(header.split(), row, strict=True)) for row in rows]
            write_tables(
                tmp_path, **{table: [tuple(map(r.get, columns)) for r in records]}
            )
        return JOBS[job_name](spark, str(tmp_path)).collect()

    return run_job


def test_golden_contacts_take_first_non_null_values_and_count_conflicts(run):
    contacts = [
        "id name email join_date phone score",
        (3, "Ann", "a@x.test", "d2", "1", 2.0),
        (1, "", "A@x.test", None, "1", NAN),
        (2, None, "a@X.test", "d1", None, None),
        (4, "Bo", " a@x.test", None, None, None),
        (5, "Cy", "NONE", None, None, NAN),
        (6, "Cy", "none", None, None, None),
    ]
    expected = [
        (1, "", "a@x.test", "d1", "1", 2.0, 3, 2),
        (4, "Bo", " a@x.test", None, None, None, 1, 0),
        (5, "Cy", "none", None, None, None, 1, 0),
        (6, "Cy", "none", None, None, None, 1, 0),
    ]
    assert_same_rows(run("build_golden_contacts", contacts=contacts), expected)


def test_duplicates_are_flagged_except_for_lowest_id(run):
    contacts = [
        "id name email score received_at",
        (1, "a", "É", NAN, at(9)),
        (2, "a", "É", None, at(1)),
        (3, "a", "é", None, at(1)),
        (4, "a", "é ", None, at(1)),
        (5, "a", None, None, at(1)),
        (6, "b", None, None, at(1)),
    ]
    expected = [
        (1, False, False, 1),
        (2, True, True, 1),
        (3, False, True, 1),
        (4, False, False, 4),
        (5, False, False, 5),
        (6, False, True, 5),
    ]
    assert_same_rows(run("mark_duplicates", contacts=contacts), expected)


def test_duplicate_keys_distinguish_exact_duplicates_from_conflicts(run):
    lineitem = [
        "l_orderkey l_linenumber l_tax",
        *[(1, 1, NAN), (1, 1, None), (1, 2, 0.1)],
        *[(2, None, 0.1), (2, None, 0.1), (2, None, 0.2)],
    ]
    assert_same_rows(
        run("find_duplicate_keys", lineitem=lineitem), [(1, 1, 2, 1), (2, None, 3, 2)]
    )


def test_completeness_rollup_distinguishes_null_groups_from_subtotals(run):
    people = [
        "id age salary department city score",
        (1, 1.0, 1.0, "d", "c", 1.0),
        (2, NAN, 1.0, "d", None, 1.0),
        (3, 1.0, 1.0, None, "c", 1.0),
    ]
    expected = [
        ("city", "d", "c", 1, 0, 1, 1.0),
        ("city", "d", None, 1, 2, 0, 0.6),
        ("city", None, "c", 1, 1, 0, 0.8),
        ("department", "d", None, 2, 2, 1, 0.8),
        ("department", None, None, 1, 1, 0, 0.8),
        ("all", None, None, 3, 3, 1, 0.8),
    ]
    assert_same_rows(run("rollup_completeness", people=people), expected)


def test_imputation_uses_department_statistic_with_global_fallback(run):
    people = [
        "id department age salary city score",
        (1, "d", 20.0, None, "b", 0.1),
        (2, "d", 31.0, None, "B", 0.2),
        (3, "d", INF, None, None, 0.9),
        (4, "d", NAN, None, None, None),
        (5, None, 90.0, NAN, "b", None),
        (6, "D", None, None, None, 0.8),
    ]
    expected = [
        (1, "d", 20.0, 0.0, "b", 0.1),
        (2, "d", 31.0, 0.0, "B", 0.2),
        (3, "d", INF, 0.0, "B", 0.9),
        (4, "d", 25.5, 0.0, "B", 0.4),
        (5, None, 90.0, 0.0, "b", 0.5),
        (6, "D", 31.0, 0.0, "b", 0.8),
    ]
    assert_same_rows(run("fill_by_department", people=people), expected)


def test_drop_strategies_are_scored_on_columns_with_missing_values(run):
    people = [
        "id name age salary department city score",
        (1, "a", NAN, None, "d", "c", 1.0),
        (2, "a", None, 1.0, "d", "c", 1.0),
        (3, "a", None, 1.0, "d", "c", 1.0),
        (4, None, 1.0, 1.0, "d", "c", 1.0),
    ]
    expected = [("age", 1, 0, 1.0), ("salary", 3, 2, 0.6667), ("any", 0, 0, 1.0)]
    expected += [(name, 4, 4, 0.0) for name in ("department", "city", "score")]
    assert_same_rows(run("score_null_drops", people=people), expected)


def test_outliers_are_replaced_with_group_median_of_valid_values(run):
    customers = [
        "id age country currency balance",
        (1, 0.0, "US", "USD", 9000.0),
        (2, 120.0, "US", None, -10.0),
        (3, 121.0, "US", None, INF),
        (4, -1.0, "us", "EUR", 9000.5),
        (5, 7.0, None, "USD", NAN),
    ]
    expected = [
        (1, 0.0, 9000.0, False, False),
        (2, 120.0, -10.0, False, False),
        (3, 60.0, -10.0, True, True),
        (4, 7.0, 4495.0, True, True),
        (5, 7.0, None, False, False),
    ]
    assert_same_rows(
        run("replace_outliers_with_median", shop_customers=customers), expected
    )


def test_currency_conversion_clears_and_exposes_outliers(run):
    expected = [
        (1, "INR", 10_000.0, 120.0, "cleared"),
        (2, "GBP", 8000.0, 10_160.0, "exposed"),
        (3, "inr", 9001.0, 9001.0, "both"),
        (4, None, 9000.004, 9000.0, "cleared"),
        (5, "EUR", INF, INF, "both"),
    ]
    non_outliers = [(6, "USD", 9000.0), (7, "GBP", NAN)]
    rows = ["id currency balance", *(row[:3] for row in expected), *non_outliers]
    assert_same_rows(
        run("compare_outliers_after_conversion", shop_customers=rows), expected
    )


def test_fix_outcomes_report_previous_values(run):
    fixes = [
        "fix_id row_id column_name new_value",
        *[
            (1, 1, "age", None),
            (2, 1, "age", 130.0),
            (3, 1, "age", 30.0),
            (4, 1, "balance", NAN),
        ],
        *[(5, None, "x", 1.0), (6, 9, "Age", 1.0), (7, 9, "age", 1.0)],
    ]
    expected = [
        (1, "superseded", -5.0, True, False),
        (2, "superseded", None, False, True),
        (3, "applied", 130.0, True, False),
        (4, "applied", None, False, False),
        (5, "incomplete", None, None, None),
        (6, "unknown_column", None, None, None),
        (7, "unknown_row", None, None, None),
    ]
    customers = ["id age balance", (1, -5.0, NAN)]
    outcomes = run(
        "report_fix_outcomes", customer_fixes=fixes, shop_customers=customers
    )
    assert_same_rows(outcomes, expected)


def test_every_foreign_key_is_checked(run):
    report = run(
        "check_all_references",
        shop_customers=["id", (1,), (2,)],
        shop_orders=["customer_id", (1,), (1,), (9,), (9,), (None,)],
        customer_updates=["customer_id"],
        customer_fixes=["row_id", (8,), (9,)],
        contacts=["id", (9,)],
        merge_requests=["keep_id drop_id", (9, 1), (9, None)],
    )
    expected = [
        ("shop_orders", "customer_id", 5, 1, 2, 1, 1, 0.4),
        ("customer_updates", "customer_id", 0, 0, 0, 0, 2, 1.0),
        ("customer_fixes", "row_id", 2, 0, 2, 2, 2, 0.0),
        ("merge_requests", "keep_id", 2, 0, 0, 0, 0, 1.0),
        ("merge_requests", "drop_id", 2, 1, 1, 1, 1, 0.0),
    ]
    assert_same_rows(report, expected)


def test_price_outliers_are_strictly_outside_exact_iqr_fences(run):
    # The quartiles are 0.2 and 0.3, so the IQR fences are exactly -0.1 and 0.6.
    prices = [
        "-$0.11",
        "$-.1",
        "0.2",
        "0.2",
        "Rs.0.25",
        "0.3",
        "0.3",
        "0.6",
        "1,000",
        "free",
    ]
    orders = [(n, "pin", price) for n, price in enumerate(prices)] + [
        (8, "pin", "1,000")
    ] * 9
    orders += [(20 + n, "cup", price) for n, price in enumerate("1 1 1 1 99".split())]
    orders += [(30 + n, None, price) for n, price in enumerate(prices)]
    flagged = run(
        "flag_price_outliers", shop_orders=["order_id product price", *orders]
    )
    assert_same_rows(
        flagged, [(0, "pin", -0.11, 0.2, 0.3), (8, "pin", 1000.0, 0.2, 0.3)]
    )


def test_reconciliation_assigns_each_order_row_first_matching_status(run):
    orders = [
        "order_id customer_id price quantity",
        *[(1, 1, "Rs.1,200", 2)] * 3,
        *[(2, 1, "-$5", 1), (3, 2, "3", None), (4, 9, "free", 1), (5, None, "4", 2)],
    ]
    customers = ["id country", (1, "IN"), (2, None)]
    totals = run("reconcile_order_totals", shop_orders=orders, shop_customers=customers)
    expected = [
        ("IN", "kept", 2, 1, 2395.0),
        ("IN", "redelivered", 2, 1, 4800.0),
        (None, "unvalued", 1, 1, 0.0),
        (None, "orphan", 2, 1, 8.0),
    ]
    assert_same_rows(totals, expected)


def test_daily_alert_requires_defect_rate_above_twice_trailing_week(run):
    orders = [
        "order_id customer_id price ordered_at received_at",
        *[
            (1, 1, "1", at(0), at(24)),
            (2, 1, "1", at(0), at(25)),
            (3, 1, "1", at(1), at(1)),
        ],
        *[(4, None, "1", at(2), at(2))] * 2,
        *[(5, 1, "1", at(168), at(168)), (6, 1, "free", at(168), at(168))],
        *[
            (7, 1, "1", at(360), at(360)),
            (8, 9, "1", at(384), at(384)),
            (9, 9, "1", None, at(0)),
        ],
    ]
    expected = [
        (date(2025, 1, 1), 4, 1, 1, 0.25, None, False),
        (date(2025, 1, 8), 2, 1, 0, 0.5, 0.25, False),
        (date(2025, 1, 16), 1, 0, 0, 0.0, None, False),
        (date(2025, 1, 17), 1, 1, 0, 1.0, 0.0, True),
    ]
    daily_metrics = run(
        "alert_daily_defects", shop_orders=orders, shop_customers=["id", (1,)]
    )
    assert_same_rows(daily_metrics, expected)


def test_type_inference_at_threshold_boundaries(run):
    int_strings = ["+7", "07.", "1E3", "41.0", "4.1e1", " 1 ", "2"]
    columns = [
        range(10),
        [*int_strings, "1,200", "7d", "NaN"],
        [*int_strings, "3", "4", ".5"],
        [*int_strings, ".5", "", "x"],
    ]
    updates = ["update_id name age balance", *zip(*columns), (9, "NaN", ".5", "x")]
    expected = [("name", 10, 7, 7, "str", 0), ("age", 10, 10, 9, "int", 0)]
    expected += [("balance", 10, 8, 7, "float", 2)]
    expected += [(name, 0, 0, 0, "str", 0) for name in ("country", "currency")]
    assert_same_rows(run("infer_column_types", customer_updates=updates), expected)


def test_sample_values_returns_first_values_by_id(run):
    names = [None, "", "a", "a", None, None, "b", None, "c", "d"]
    rows = run("sample_values", contacts=["id name", *reversed(list(enumerate(names)))])
    without_nulls = [
        ("name", True, n, key, names[key]) for n, key in enumerate([1, 2, 3, 6, 8], 1)
    ]
    with_nulls = [
        (column, False, key + 1, key, names[key] if column == "name" else None)
        for column in ("name", "email", "join_date", "phone")
        for key in range(8)
    ]
    assert_same_rows(rows, without_nulls + with_nulls)


def test_nulls_are_injected_by_per_column_modulus(run):
    header = (
        "o_orderkey o_custkey o_orderstatus o_totalprice o_orderdate o_orderpriority"
    )
    expected = [
        (0, None, None, None, None, None),
        (1, 3, "F", NAN, START_TIME, "low"),
        (-35, None, "F", NAN, None, "low"),
        (12, 3, None, None, START_TIME, "low"),
        (8, 3, None, NAN, START_TIME, None),
    ]
    orders = [header, *((row[0], 3, "F", NAN, START_TIME, "low") for row in expected)]
    assert_same_rows(run("inject_nulls", orders=orders), expected)


def test_violations_are_injected_by_key_modulo(run):
    expected = [
        (0, None, 2.0, "USD"),
        (101, None, 2000.0, "INR"),
        (1050, 91, 2.0, "EUR"),
        (-25, 1016, 2.0, "GBP"),
        (3, 7, -2.0, "GBP"),
    ]
    orders = [
        "o_orderkey o_custkey o_totalprice",
        *((row[0], 7, 2.0) for row in expected),
    ]
    actual = run(
        "inject_violations", orders=orders, customer=["c_custkey", (7,), (40,)]
    )
    assert_same_rows(actual, expected)


def test_date_recovery_only_misparses_day_first_and_rejects_year_first_slash_formats(
    run,
):
    order_dates = [
        datetime(2021, 4, 9),
        datetime(2021, 4, 4),
        datetime(2021, 4, 19, 8),
        None,
    ]
    expected = [(format_id, 3, 3, 0, 0) for format_id in (1, 2, 3, 5, 6, 7)]
    recovery = run(
        "measure_date_recovery",
        orders=["o_orderkey o_orderdate", *enumerate(order_dates)],
    )
    assert_same_rows(recovery, [*expected, (4, 3, 2, 1, 0), (8, 3, 0, 0, 3)])


def test_upsert_replaces_entire_record_with_latest_update(run):
    customers = ["id name age balance", (1, "kept", 30.9, INF), (2, "old", 40.0, 5.0)]
    updates = [
        "update_id customer_id name age balance changed_at",
        (9, 2, "earlier", "1", "1", at(1)),
        (1, 2, "tied", "2", "2", at(2)),
        (2, 2, None, "-7.9", "1,200", at(2)),
        *[(3, 3, "new", "7d", " 1E3 ", at(0))] * 2,
    ]
    expected = [
        (1, "kept", 30, None, None, None, "kept"),
        (2, None, -7, None, None, None, "updated"),
        (3, "new", 0, None, None, 1000.0, "inserted"),
    ]
    merged = run("upsert_customers", shop_customers=customers, customer_updates=updates)
    assert_same_rows(merged, expected)


def test_contact_stream_keeps_earliest_record_per_email(run):
    contacts = [
        "id email join_date phone received_at",
        (1, "a", "x", "1", at(5)),
        (2, "A", " 9  April 2021", "+1 (555) 010-2030", at(1)),
        (3, "a", "x", "1", at(1)),
        (4, None, "2021/04/09", None, at(2)),
        (5, None, None, "1", at(3)),
    ]
    expected = [
        (2, "A", "2021-04-09", "5550102030", 3, at(5)),
        (4, None, "2021/04/09", "", 2, at(3)),
    ]
    assert_same_rows(run("stream_clean_contacts", contacts=contacts), expected)


def test_fix_stream_applies_highest_fix_id_per_cell(run):
    fixes = [
        "fix_id row_id column_name new_value",
        *[
            (5, 1, "age", None),
            (4, 1, "age", 9.0),
            (2, 1, "balance", 1.005),
            (8, 1, "name", 1.0),
        ],
    ]
    customers = ["id age balance", (1, 30.0, 1.0), (2, 30.5, NAN)]
    fixed = run("stream_apply_fixes", customer_fixes=fixes, shop_customers=customers)
    assert_same_rows(fixed, [(1, None, 1.005, 5), (2, 30.5, None, None)])


def test_order_stream_strips_prices_and_deduplicates_orders(run):
    amounts = {
        "$1,234.50": 1234.5,
        "-$5.00": 5.0,
        "Rs.45": 0.45,
        "Rs. 4.50": None,
        None: None,
    }
    orders = [(n, 1, price) for n, price in enumerate(amounts)] * 2 + [
        (8, None, "1"),
        (9, 2, "1"),
    ]
    repaired = run(
        "stream_repair_orders",
        shop_orders=["order_id customer_id price", *orders],
        shop_customers=["id", (1,)],
    )
    expected = [
        (n, 1, None, amount, None, None) for n, amount in enumerate(amounts.values())
    ]
    assert_same_rows(repaired, expected)


def test_hourly_quality_counts_rows_including_duplicates_by_event_time(run):
    orders = [
        "order_id customer_id price quantity ordered_at",
        *[(1, 1, "$1", 1, at(0.99))] * 2,
        *[(2, None, "free", 0, at(0)), (3, 1, "1", None, at(1)), (4, 9, None, 1, None)],
    ]
    hourly_metrics = run(
        "stream_hourly_quality", shop_orders=orders, shop_customers=["id", (1,)]
    )
    assert_same_rows(
        hourly_metrics, [(at(0), 3, 1, 1, 1, 2 / 3), (at(1), 1, 0, 0, 1, 0.0)]
    )


def test_orphan_resolution_window_is_exactly_two_days(run):
    orders = [
        (1, 1, at(0)),
        (2, 5, at(49)),
        (3, 5, at(1)),
        (4, 5, at(0.99)),
        (5, None, at(0)),
    ]
    actual = run(
        "stream_resolve_orphans",
        shop_orders=["order_id customer_id received_at", *orders * 2, (6, 7, at(0))],
        customer_updates=[
            "update_id customer_id received_at",
            (1, 5, at(60)),
            (2, 5, at(49)),
        ],
        shop_customers=["id", (1,)],
    )
    expected = [
        (2, 5, "announced", at(49)),
        (3, 5, "resolved", at(49)),
        (4, 5, "orphan", None),
    ]
    assert_same_rows(
        actual, [*expected, (5, None, "orphan", None), (6, 7, "orphan", None)]
    )

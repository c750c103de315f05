"""Recipes, audits and searches on three small datasets with hand-computed expected results."""

from unittest.mock import Mock

import pytest

from tablewash.datasets import CONTACTS_SPEC, PEOPLE_SPEC, SHOP_SPEC
from tablewash.operators.totals import collect_counts
from tablewash.plans.audit import audit_recipe
from tablewash.plans.search import search_recipe
from tablewash.plans.steps import Step, standard_recipe
from tablewash.sources.catalog import SCHEMAS
from tests.support import create_dataframe

# Raw join dates and phone numbers for the signups fixture.
RAW_DATES_AND_PHONES = [
    ("Jan 5 2024", "9876543210"),
    ("15/03/2023", "+91-98765-43210"),
    ("2022-07-20", "98765 43210"),
    ("December 1 2023", "(987) 654-3210"),
    ("04-11-2021", "9876-543210"),
    ("2023/08/30", "+919876543210"),
    ("20230115", "987-654-3210"),
    ("Feb 28 2022", "9876543210"),
    ("2024-01-01", "+91 98765 43210"),
    ("March 15 2023", "9876543210"),
]

# Age, currency and balance of each customer in the shop fixture, followed by the outlier fixes.
ACCOUNTS = [
    (25.0, "INR", 1500.0),
    (999.0, "USD", 200.0),
    (32.0, "USD", 99999.0),
    (-5.0, "EUR", 50.0),
    (45.0, "GBP", 320.0),
    (28.0, "INR", 180.0),
    (52.0, "USD", 430.0),
    (150.0, "GBP", 9999.0),
    (38.0, "INR", 270.0),
    (41.0, "USD", 510.0),
]
OUTLIER_FIXES = [
    (2, "age", 30),
    (4, "age", 25),
    (8, "age", 50),
    (3, "balance", 500),
    (8, "balance", 400),
]


@pytest.fixture(scope="module")
def staff(spark):
    """Thirty people whose five tracked columns have 6, 8, 5, 5 and 4 missing values."""
    people_df = spark.range(30).selectExpr(
        "id + 1 AS id",
        "'someone' AS name",
        "if(id % 5 = 0, double('NaN'), 20 + id) AS age",
        "if(id % 4 = 0, NULL, 1000D) AS salary",
        "if(id % 6 = 0, NULL, 'Sales') AS department",
        "if(id % 7 = 0, NULL, 'Zug') AS city",
        "if(id % 8 = 0, NULL, 0.5D) AS score",
    )
    return {"people": people_df}


@pytest.fixture(scope="module")
def signups(spark):
    """Twenty contacts, plus two exact duplicates of the first and a case variant of the second."""
    rows = [
        (n, f"User_{n}", f"user{n}@example.com", *date_and_phone, 1.0)
        for n, date_and_phone in enumerate(RAW_DATES_AND_PHONES * 2, start=1)
    ]
    rows += [(21, *rows[0][1:]), (22, *rows[0][1:])]
    rows += [(23, "User_2", "USER2@EXAMPLE.COM", *rows[1][3:])]
    return {
        "contacts": create_dataframe(
            spark, SCHEMAS["contacts"].rsplit(", ", 1)[0], rows
        )
    }


@pytest.fixture(scope="module")
def shop(spark):
    """Ten customers with five outliers and six non-USD balances; four of 20 orders are orphans."""
    customers = [
        (n, "someone", age, "US", *money_fields)
        for n, (age, *money_fields) in enumerate(ACCOUNTS, 1)
    ]
    orders = [
        (n, n % 10 + 1 if n < 16 else 50 + n, ["$12.50", "Rs.300"][n % 2])
        for n in range(20)
    ]
    fixes = [(fix_id, *fix) for fix_id, fix in enumerate(OUTLIER_FIXES)]
    return {
        "shop_customers": create_dataframe(spark, SCHEMAS["shop_customers"], customers),
        "shop_orders": create_dataframe(
            spark, "order_id bigint, customer_id bigint, price string", orders
        ),
        "customer_fixes": create_dataframe(spark, SCHEMAS["customer_fixes"], fixes),
    }


def audit(spec, tables, steps=None):
    records = audit_recipe(spec, tables, steps or standard_recipe(spec, tables))
    return {name: [record[name] for record in records] for name in records[0]}


def test_filling_missing_values(staff):
    metrics = audit(PEOPLE_SPEC, staff)
    assert metrics["issues_remaining"] == [28, 22, 14, 9, 4, 0]
    assert metrics["affected"] == [0, 6, 8, 5, 5, 4]
    assert metrics["score"] == [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]


def test_nulls_in_dropped_rows_count_as_resolved(staff):
    steps = [Step("people", "drop_nulls", "age"), Step("people", "drop_nulls")]
    metrics = audit(PEOPLE_SPEC, staff, steps)
    assert metrics["people_rows"] == [30, 24, 13]
    assert metrics["affected"] == [0, 6, 11]
    assert metrics["issues_remaining"] == [28, 17, 0]
    assert metrics["score"] == [0.0, 0.38, 1.0]


def test_standardizing_contacts(signups):
    metrics = audit(CONTACTS_SPEC, signups)
    assert metrics["n_rows"] == [23, 21, 20, 20, 20]
    assert metrics["exact_dups"] == [2, 0, 0, 0, 0]
    assert metrics["near_dups"] == [3, 1, 0, 0, 0]
    assert metrics["bad_dates"] == [19, 17, 16, 2, 2]
    assert metrics["bad_phones"] == [15, 15, 14, 14, 0]
    assert metrics["issues_remaining"] == [36, 32, 30, 16, 2]
    assert metrics["score"] == [0.1565, 0.4629, 0.55, 0.76, 0.97]


def make_fix_outlier_action(row_id, column, value):
    return {
        "action_type": "fix_outlier",
        "column": column,
        "row_id": row_id,
        "value": value,
    }


def test_repairing_shop_tables_with_individual_actions(shop):
    cast = {"action_type": "cast_column"}
    actions = [
        cast | {"column": "age", "target_type": "int"},
        cast | {"column": "price", "table": "shop_orders", "target_type": "float"},
        {"action_type": "remove_orphans"},
        *(make_fix_outlier_action(*fix) for fix in OUTLIER_FIXES),
        {"action_type": "normalize_column", "column": "currency", "format": "USD"},
        {"action_type": "done"},
    ]
    metrics = audit(
        SHOP_SPEC, shop, [Step.from_action(action, SHOP_SPEC) for action in actions]
    )
    assert all(metrics["success"])
    assert metrics["issues_remaining"] == [15, 15, 15, 11, 10, 9, 8, 7, 6, 0, 0]
    assert metrics["score"] == [
        0.1,
        0.225,
        0.35,
        0.6,
        0.65,
        0.7,
        0.75,
        0.8,
        0.85,
        1.0,
        1.0,
    ]


def test_fix_outlier_allows_null_value_but_requires_existing_row(shop):
    actions = [
        make_fix_outlier_action(4, "age", None),
        make_fix_outlier_action(99, "age", 1),
        make_fix_outlier_action(None, "age", 1),
    ]
    metrics = audit(
        SHOP_SPEC, shop, [Step.from_action(action, SHOP_SPEC) for action in actions]
    )
    assert metrics["success"] == [True, True, False, False]
    assert metrics["outliers"] == [5, 4, 4, 4]


def test_recipe_can_merge_rows(spark, signups):
    tables = signups | {
        "merge_requests": create_dataframe(
            spark, SCHEMAS["merge_requests"], [(1, 2, 23)]
        )
    }
    pair_merge_step = Step.from_action(
        {"action_type": "merge_rows", "id1": 1, "id2": 21}, CONTACTS_SPEC
    )
    metrics = audit(
        CONTACTS_SPEC, tables, [Step("contacts", "merge_rows"), pair_merge_step]
    )
    assert metrics["near_dups"] == [3, 2, 1]


def test_checks_still_run_after_input_columns_are_cast(shop):
    casts = [("shop_customers", "age", "str"), ("shop_orders", "customer_id", "str")]
    casts += [("shop_customers", "currency", "int")]
    metrics = audit(
        SHOP_SPEC, shop, [Step(table, "cast_column", *cast) for table, *cast in casts]
    )
    assert metrics["outliers"] == [5, 5, 5, 5]
    assert metrics["orphans"] == [4, 4, 4, 4]
    assert metrics["off_currency"] == [6, 6, 6, 10]


def test_search_stops_when_no_step_improves_score(signups):
    result = search_recipe(
        CONTACTS_SPEC, signups, standard_recipe(CONTACTS_SPEC, signups), step_limit=20
    )
    assert [step.argument for step in result.steps] == ["fuzzy", "DATE", "PHONE"]
    assert [assessment["score"] for assessment in result.assessments] == [
        0.1565,
        0.55,
        0.76,
        0.97,
    ]
    assert result.stop_reason == "no_gain"
    assert result.tables["contacts"].count() == 20


@pytest.mark.parametrize(
    ("limit", "score", "reason"), [(2, 0.4, "step_limit"), (9, 1.0, "target_reached")]
)
def test_search_stops_at_step_limit_or_target_score(staff, limit, score, reason):
    result = search_recipe(
        PEOPLE_SPEC, staff, standard_recipe(PEOPLE_SPEC, staff), limit
    )
    assert (result.assessments[-1]["score"], result.stop_reason) == (score, reason)


def test_search_evaluates_all_candidates_in_one_scan_per_iteration(staff, monkeypatch):
    collect_counts_spy = Mock(wraps=collect_counts)
    monkeypatch.setattr("tablewash.plans.search.collect_counts", collect_counts_spy)
    search_recipe(PEOPLE_SPEC, staff, standard_recipe(PEOPLE_SPEC, staff), step_limit=9)
    columns_per_scan = [
        [len(df.columns) for _, df in call.args[0]]
        for call in collect_counts_spy.call_args_list
    ]
    assert columns_per_scan == [[5 * n_candidates] for n_candidates in (5, 4, 3, 2, 1)]


def test_search_fixes_balances_before_currency_conversion_even_without_score_gain(
    spark, shop
):
    fixes_df = create_dataframe(
        spark, SCHEMAS["customer_fixes"], [(1, 1, "balance", 100)]
    )
    tables = shop | {"customer_fixes": fixes_df}
    result = search_recipe(
        SHOP_SPEC, tables, standard_recipe(SHOP_SPEC, tables)[:-3:-1], step_limit=9
    )
    assert [step.action_type for step in result.steps] == [
        "fix_outlier",
        "normalize_column",
    ]
    assert result.tables["shop_customers"].filter("id = 1").first().balance == 1.2


def test_search_scores_no_worse_than_applying_candidates_in_order(staff):
    result = search_recipe(
        PEOPLE_SPEC,
        staff,
        standard_recipe(PEOPLE_SPEC, staff),
        step_limit=9,
        target=0.3,
    )
    assert [assessment["score"] for assessment in result.assessments] == [
        0.0,
        0.2,
        0.4,
        0.6,
        0.8,
        1.0,
    ]


def test_new_nulls_do_not_offset_resolved_nulls_in_score(spark):
    def make_people_tables(*ages):
        rows = [(key, "n", age, 1.0, "d", "c", 1.0) for key, age in enumerate(ages)]
        return {"people": create_dataframe(spark, SCHEMAS["people"], rows)}

    _, assessment = PEOPLE_SPEC.compare(
        make_people_tables(None, 30.0), make_people_tables(25.0, None)
    )
    assert (assessment["score"], assessment["issues_remaining"]) == (1.0, 1)
    assert (
        PEOPLE_SPEC.compare(
            make_people_tables(None, None, None, None), make_people_tables(1.0, None)
        )[1]["score"]
        == 0.75
    )

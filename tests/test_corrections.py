"""Tests for cell edits, declarative rules and foreign key remapping, using handwritten rows."""

from datetime import datetime
from unittest.mock import patch

import pytest

from tablewash.jobs.corrections import fix_cells
from tablewash.jobs.custom import clean_custom_dataset
from tablewash.jobs.custom_sql import WHOLESALE_CLEANING
from tablewash.jobs.merging import redirect_merged_contacts
from tablewash.operators.duplicates import deduplicate_with_counts
from tablewash.plans import declared
from tablewash.sources import scratch
from tests.support import (
    NAN,
    assert_matches_sql,
    normalize_rows,
    create_dataframe,
    get_physical_plan,
    read_report,
    read_table,
    collect_sorted_rows,
    session_setting,
    write_tables,
)

NOON = datetime(2025, 1, 1, 12)


def written(output_dir, table):
    return normalize_rows(row.values() for row in read_table(output_dir, table))


def test_cell_edits_of_any_type_apply_to_all_duplicate_rows(spark, tmp_path):
    order = (7, 1, "lamp", "$1", 0, None, NOON)
    edits = [
        (("shop_customers", 1, "age", "41"), None),
        (("shop_customers", 1, "age", " 2.5e2 "), None),
        (("shop_customers", 1, "age", "old"), "unfit_value"),
        (("shop_customers", 1, "currency", " eur "), None),
        (("shop_customers", 2, "balance", None), None),
        (("shop_customers", 3, "age", "1"), "unknown_row"),
        (("shop_customers", None, "age", "1"), "unknown_row"),
        (("shop_customers", 1, "id", "9"), "unknown_column"),
        (("shop_orders", 7, "quantity", "9007199254740993"), None),
        (("shop_orders", 7, "quantity", "1.5"), "unfit_value"),
        (("shop_orders", 7, "ordered_at", "2025-01-01 12:00"), None),
        (("shop_orders", 7, None, "1"), "unknown_column"),
        ((None, 7, "quantity", "1"), "unknown_table"),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        shop_customers=[
            (1, "a", NAN, "US", "USD", NAN),
            (2, "b", 3.0, "US", None, 4.0),
        ],
        shop_orders=[order, order],
        people=[],
        cell_edits=[(edit_id, *edit) for edit_id, (edit, _) in enumerate(edits)][::-1],
    )
    assert collect_sorted_rows(fix_cells(spark, input_dir, str(tmp_path))) == [
        ("shop_customers", 1, "age", 2, 1, None, 250.0, None, None),
        ("shop_customers", 1, "currency", 1, 1, None, None, "USD", " eur "),
        ("shop_customers", 2, "balance", 1, 1, 4.0, None, None, None),
        ("shop_orders", 7, "ordered_at", 1, 2, None, None, None, "2025-01-01 12:00:00"),
        ("shop_orders", 7, "quantity", 1, 2, 0.0, 2.0**53, None, None),
    ]
    output_dir = tmp_path / "fix_cells"
    assert (
        written(output_dir, "shop_orders")
        == [(7, 1, "lamp", "$1", 2**53 + 1, NOON, NOON)] * 2
    )
    assert written(output_dir, "shop_customers") == normalize_rows(
        [(1, "a", 250.0, "US", " eur ", NAN), (2, "b", 3.0, "US", None, None)]
    )
    rejections = {
        row["edit_id"]: row["rejection"]
        for row in read_table(output_dir, "rejected_edits")
    }
    assert rejections == {
        edit_id: reason for edit_id, (_, reason) in enumerate(edits) if reason
    }
    assert read_report(tmp_path, "fix_cells")["rejected"]["unfit_value"] == 2


CORRECTION_RULES = {
    "shifts": {"references": {"worker": ["workers", "id"]}, "defaults": {"hours": 8}},
    "workers": {"references": {"boss": ["workers", "id"], "site": ["sites", "id"]}},
    "sites": {"required": ["name"], "ranges": {"area": {"high": 10}}},
}


@pytest.fixture(scope="module")
def firm(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("firm")
    tables = {
        "sites": (
            "id bigint, name string, area double",
            [
                (1, "a", NAN),
                (1, "a", None),
                (2, None, 11.0),
                (3, "c", 10.5),
                (4, "d", 10.0),
            ],
        ),
        # Removing site 3 orphans worker 3, which cascades to workers 4 and 5 through `boss`.
        "workers": (
            "id bigint, boss bigint, site bigint",
            [(1, 1, 1), (2, 1, 4), (3, 1, 3), (4, 3, 1), (5, 4, 1), (6, None, 1)],
        ),
        "shifts": (
            "worker bigint, hours double",
            [(1, None), (1, 8.0), (2, 4.0), (5, None)],
        ),
    }
    for name, (schema, rows) in tables.items():
        create_dataframe(spark, schema, rows).write.parquet(
            str(input_dir / f"{name}.parquet")
        )
    return str(input_dir)


@pytest.mark.parametrize(
    "rules", [CORRECTION_RULES, dict(reversed(CORRECTION_RULES.items()))]
)
def test_deletes_cascade_transitively_regardless_of_rule_order(
    spark, tmp_path, firm, rules
):
    assert collect_sorted_rows(
        clean_custom_dataset(spark, firm, str(tmp_path), rules)
    ) == [
        ("shifts", 4, 0, 0, 0, 1, 3, 1, 0.5),
        ("sites", 5, 1, 1, 1, 0, 2, 0, 0.4),
        ("workers", 6, 0, 0, 0, 4, 2, 0, 2 / 6),
    ]
    assert written(tmp_path / "clean_custom_dataset", "shifts") == [
        (1, 8.0),
        (1, 8.0),
        (2, 4.0),
    ]
    remaining = read_report(tmp_path, "clean_custom_dataset")["issues_remaining"]
    issues = {
        (table, kind)
        for table in remaining
        for kind, n in remaining[table].items()
        if n
    }
    assert issues == {("shifts", "n_duplicate")}


def test_long_self_referencing_chain_is_removed_in_few_iterations(spark):
    orphan_rows = [(f"v{n}", f"v{n - 1}") for n in range(2000)]
    valid_rows = [
        ("root", "root"),
        ("ping", "pong"),
        ("pong", "ping"),
        ("tail", "ping"),
    ]
    # A duplicated key stays valid as long as at least one of its rows is valid.
    valid_rows += [("fork", "root"), ("leaf", "fork"), (None, "leaf")]
    orphan_rows += [
        ("fork", "v1999"),
        ("lost", "v5"),
        ("lost", "v900"),
        ("twig", "lost"),
        (None, "v7"),
    ]
    versions_df = create_dataframe(
        spark, "id string, previous string", orphan_rows + valid_rows
    )
    rules = {
        "versions": declared.TableRules(references={"previous": ["versions", "id"]})
    }
    with patch.object(
        declared, "_with_orphans", wraps=declared._with_orphans
    ) as orphan_check_spy:
        (evaluated_df,) = declared.evaluate_tables(
            {"versions": versions_df}, rules
        ).values()
    assert collect_sorted_rows(
        declared.get_cleaned_rows(evaluated_df, rules["versions"])
    ) == normalize_rows(valid_rows)
    assert orphan_check_spy.call_count <= 4


@pytest.mark.parametrize(("n_copies", "n_groupings"), [(0, 0), (2, 1)])
def test_full_rows_are_shuffled_at_most_once_and_only_for_duplicates(
    spark, tmp_path, no_broadcast, n_copies, n_groupings
):
    trips = [(1, 9, "coal"), (None, 2, "salt"), *[(1, 2, "tea")] * (1 + n_copies)]
    tables = {
        "ports": create_dataframe(spark, "id bigint", [(1,), (2,)]),
        "trips": create_dataframe(
            spark, "origin bigint, goal bigint, cargo string", trips
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    foreign_keys = {"origin": ["ports", "id"], "goal": ["ports", "id"]}
    rules = {"ports": {}, "trips": {"references": foreign_keys}}
    with patch.object(scratch, "write_table", wraps=scratch.write_table) as write_spy:
        result = clean_custom_dataset(spark, str(tmp_path), rules=rules)
    assert collect_sorted_rows(result)[1] == (
        "trips",
        len(trips),
        n_copies,
        0,
        0,
        2,
        1,
        0,
        1 / len(trips),
    )
    nodes = [
        node
        for call in write_spy.mock_calls
        for node in get_physical_plan(call.args[0]).splitlines()
    ]
    assert (
        sum("hashpartitioning" in node and "cargo" in node for node in nodes)
        == n_groupings
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_duplicates_are_distinguished_from_hash_collisions(spark, threshold):
    # Spark's hash functions skip nulls, so these two rows collide.
    colliding_rows = [(2, None, 1.0), (None, 2, 1.0)]
    duplicates = [
        (1, 1, NAN),
        (1, 1, None),
        (3, 1, 0.0),
        (3, 1, -0.0),
        (3, 1, 0.0),
        *[(4, 2, 1.0)] * 2,
    ]
    tables = {
        "staff": create_dataframe(
            spark,
            "id bigint, boss bigint, pay double",
            [*colliding_rows, *duplicates, (5, 3, 1.0)],
        ),
        "desks": create_dataframe(spark, "owner bigint", []),
    }
    rules = {
        "staff": declared.TableRules(references={"boss": ["staff", "id"]}),
        "desks": declared.TableRules(references={"owner": ["staff", "id"]}),
    }
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        evaluated_tables = declared.evaluate_tables(tables, rules)
    assert collect_sorted_rows(evaluated_tables["desks"]) == []
    assert collect_sorted_rows(evaluated_tables["staff"]) == normalize_rows(
        [
            (None, 2, 1.0, 1, "orphan"),
            (1, 1, NAN, 2, None),
            (2, None, 1.0, 1, "orphan"),
            (3, 1, 0.0, 3, None),
            (4, 2, 1.0, 2, "orphan"),
            (5, 3, 1.0, 1, None),
        ]
    )


@pytest.mark.parametrize(
    "value",
    [
        "map('size', least(id, 1))",
        "collate(elt(int(id) + 1, 'b', 'a', 'A'), 'UTF8_LCASE')",
        "array(double(elt(int(id) + 1, '1', '0.0', '-0.0')))",
    ],
)
def test_deduplication_supports_any_column_type(spark, value):
    deduplicated_df = deduplicate_with_counts(
        spark.range(3).selectExpr(f"{value} AS value")
    )
    assert collect_sorted_rows(deduplicated_df.select("_copies")) == [(1,), (2,)]


@pytest.mark.parametrize(
    ("rules", "reason"),
    [
        ({"offices": {}}, "unknown table"),
        ({"shifts": CORRECTION_RULES["shifts"]}, "unknown table"),
        ({"sites": {"references": {"id": ["sites", "code"]}}}, "unknown column"),
        ({"sites": {"required": ["Name"]}}, "unknown column"),
        ({"sites": {"ranges": {"name": {"low": 0}}}}, "does not hold numbers"),
        ({"sites": {"defaults": {"area": "wide"}}}, "cannot fill"),
        ({"sites": {"needed": ["name"]}}, "malformed"),
    ],
)
def test_rules_are_validated_before_processing(spark, firm, rules, reason):
    with pytest.raises(ValueError, match=reason):
        clean_custom_dataset(spark, firm, rules=rules)


def test_wholesale_rules_match_reference_sql(spark, medium_dir, no_broadcast):
    assert_matches_sql(
        clean_custom_dataset(spark, medium_dir), WHOLESALE_CLEANING, medium_dir
    )


def test_reviews_are_remapped_to_final_surviving_contacts(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        contacts=[(key, *[None] * 6) for key in range(1, 7)],
        merge_requests=[
            (1, 2, 3),
            (2, 1, 2),
            (3, 4, 3),
            (4, 5, 6),
            (5, 6, 5),
            (6, 99, 4),
        ],
        pair_reviews=[
            (1, 3, 4, True),
            (2, 3, 2, None),
            (3, 99, 99, False),
            (4, 6, 5, True),
        ],
    )
    assert collect_sorted_rows(redirect_merged_contacts(spark, input_dir)) == [
        (1, 1, 4, True, True, False),
        (2, 1, 1, None, True, True),
        (3, 99, 99, False, False, True),
        (4, 5, 5, True, True, True),
    ]

"""Operator options and invariants that the built-in jobs do not exercise."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tablewash.datasets import SHOP_SPEC
from tablewash.operators import (
    changes,
    duplicates,
    foreign_keys,
    inject,
    normalize,
    nulls,
)
from tablewash.sources.catalog import load_table
from tests.support import NAN, create_dataframe, collect_sorted_rows


@pytest.mark.parametrize(
    ("column", "value"),
    [("n", 1.5), ("n", "1"), ("n", True), ("x", NAN), ("x", None), ("s", 0)],
)
def test_fill_nulls_rejects_incompatible_values(spark, column, value):
    with pytest.raises(ValueError, match="cannot fill"):
        nulls.fill_nulls(
            create_dataframe(spark, "n bigint, x double, s string", []), {column: value}
        )


def test_fill_defaults_preserves_column_types(spark):
    df = spark.sql(
        "SELECT int(NULL) AS n, float('NaN') AS x, string(NULL) AS s, date(NULL) AS d"
    )
    filled_df = nulls.fill_defaults(df, df.columns, {"n": 2.0, "d": date(2020, 1, 1)})
    assert filled_df.dtypes == df.dtypes
    assert collect_sorted_rows(filled_df) == [(2, 0.0, "0", date(2020, 1, 1))]


def test_normalization_and_casts_can_preserve_nulls(spark):
    df = create_dataframe(spark, "s string, x double", [(None, NAN), ("a1-2", 1.5)])
    normalized_df = normalize.normalize_phones(df, "s", keep_nulls=True)
    assert collect_sorted_rows(normalize.cast_string(normalized_df, "x")) == [
        (None, None),
        ("12", "1.5"),
    ]
    assert collect_sorted_rows(normalize.cast_int(df, "x", default=None)) == [
        (None, None),
        ("a1-2", 1),
    ]


def test_numeric_prices_are_not_parsed_as_strings(spark):
    df = create_dataframe(spark, "price double", [(-1e7,)])
    assert collect_sorted_rows(normalize.parse_money(df, "price", "strip")) == [(-1e7,)]


def test_currencies_convert_at_the_given_rates(spark):
    df = create_dataframe(
        spark, "amount bigint, code string", [(10, "CHF"), (10, "USD")]
    )
    converted_df = normalize.convert_currency(df, "amount", "code", {"CHF": 2}, "EUR")
    assert collect_sorted_rows(converted_df) == [(10.0, "USD"), (20.0, "EUR")]


def test_child_table_splits_into_matched_and_orphan_rows(spark):
    child_df = create_dataframe(spark, "fk bigint", [(1,), (1,), (2,), (None,)])
    parent_df = create_dataframe(spark, "pk int", [(1,), (1,), (None,)])
    assert collect_sorted_rows(
        foreign_keys.remove_orphans(child_df, "fk", parent_df, "pk")
    ) == [(1,), (1,)]
    assert collect_sorted_rows(
        foreign_keys.find_orphans(child_df, "fk", parent_df, "pk")
    ) == [(None,), (2,)]
    assert collect_sorted_rows(
        foreign_keys.count_orphans(child_df, "fk", parent_df, "pk")
    ) == [(2,)]


def test_non_numeric_foreign_key_is_an_orphan_rather_than_an_error(spark):
    child_df = create_dataframe(spark, "fk string", [("1",), ("walk-in",)])
    assert collect_sorted_rows(
        foreign_keys.find_orphans(child_df, "fk", spark.range(3), "id")
    ) == [("walk-in",)]


def test_deduplication_removes_exactly_the_injected_duplicates(spark):
    clean_df = spark.range(-20, 20).selectExpr("id", "concat('name', id) AS name")
    duplicate_specs = [
        inject.DuplicateSpec(1, F.col("id") < 0),
        inject.DuplicateSpec(2, F.col("id") > 15, {"name": F.upper("name")}),
    ]
    dirty_df = inject.inject_duplicates(clean_df, "id", duplicate_specs).drop("copy_no")
    assert (dirty_df.count(), duplicates.dedup_exact(dirty_df, "id").count()) == (
        64,
        44,
    )
    assert collect_sorted_rows(
        duplicates.dedup_casefold(dirty_df, "id", "name")
    ) == collect_sorted_rows(clean_df)


def test_undo_changes_reverts_logged_repair(spark, awkward_dir):
    def repair(df):
        return SHOP_SPEC.convert_currency(normalize.cast_int(df, "age"))

    raw_df = load_table(spark, awkward_dir, "shop_customers")
    columns = ["age", "balance", "currency"]
    log_df = changes.build_change_log(raw_df, "id", columns, repair)
    without_nan_df = normalize.cast_columns(
        raw_df, {"age": "float", "balance": "float"}
    )
    assert collect_sorted_rows(
        changes.undo_changes(repair(raw_df), "id", columns, log_df)
    ) == collect_sorted_rows(without_nan_df)

"""Tests for job outputs, reports, restart behavior and input validation."""

import logging

import pytest

from tablewash import cli
from tablewash.jobs import (
    audits,
    cleaning,
    customers,
    dedup,
    formats,
    gaps,
    orders,
    profiles,
)
from tablewash.jobs.scorecard import clean_all_datasets
from tablewash.sources.catalog import load_table
from tablewash.sources.scratch import new_scratch_path
from tests import awkward_tables
from tests.support import read_report, read_table, collect_sorted_rows, write_tables


def list_data_files(output_dir):
    return sorted(
        path for path in output_dir.rglob("part-*") if "scorecard" not in path.parts
    )


@pytest.mark.parametrize(
    ("job", "table", "figure"),
    [
        (gaps.drop_nulls, "people", "rows_dropped"),
        (gaps.drop_incomplete_rows, "people", "rows_dropped"),
        (dedup.dedup_exact, "contacts", "rows_removed"),
        (dedup.dedup_casefold_keep_nulls, "contacts", "rows_removed"),
    ],
)
def test_removed_rows_are_reported(spark, awkward_dir, tmp_path, job, table, figure):
    n_retained = job(spark, awkward_dir, str(tmp_path)).count()
    n_removed = len(read_table(awkward_dir, table)) - n_retained
    assert read_report(tmp_path, job.__name__)[figure] == n_removed > 0


@pytest.mark.parametrize(
    ("job", "figure", "condition"),
    [
        (formats.normalize_dates, "not_read", "NOT parsed"),
        (formats.convert_known_currencies, "rows_converted", "converted"),
        (orders.find_orphans, "orphans", "true"),
        (orders.quarantine_orders, "no_price", "reasons LIKE '%no_price%'"),
        (cleaning.repair_orders, "rows_out", "true"),
    ],
)
def test_report_metrics_match_results(
    spark, awkward_dir, tmp_path, job, figure, condition
):
    n_rows = job(spark, awkward_dir, str(tmp_path)).filter(condition).count()
    assert read_report(tmp_path, job.__name__)[figure] == n_rows > 0


@pytest.mark.parametrize("job", [cleaning.clean_people, cleaning.clean_contacts])
def test_cleaning_is_idempotent(spark, awkward_dir, tmp_path, job):
    cleaned_df = job(spark, awkward_dir, str(tmp_path))
    assert collect_sorted_rows(
        job(spark, str(tmp_path / job.__name__))
    ) == collect_sorted_rows(cleaned_df)


def test_reported_score_matches_output_table(spark, awkward_dir, tmp_path):
    cleaning.clean_contacts(spark, awkward_dir, str(tmp_path))
    scores_df = audits.score_standardization(
        spark, awkward_dir, str(tmp_path / "clean_contacts")
    )
    scores_after = scores_df.filter("stage = 'after'").drop("stage").first().asDict()
    assert (
        scores_after.items()
        <= read_report(tmp_path, "clean_contacts")["result"].items()
    )


def test_each_order_is_either_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    orders.quarantine_orders(spark, awkward_dir, str(tmp_path))
    output_dir = tmp_path / "quarantine_orders"
    accepted = read_table(output_dir, "accepted")
    quarantined = read_table(output_dir, "quarantined")
    assert not any(row["reasons"] for row in accepted) and all(
        row["reasons"] for row in quarantined
    )
    order_ids = {row["order_id"] for row in read_table(awkward_dir, "shop_orders")}
    assert sorted(row["order_id"] for row in accepted + quarantined) == sorted(
        order_ids
    )


def test_all_orders_are_orphans_when_customers_table_is_empty(spark, tmp_path):
    tables = awkward_tables.build_tables() | {"shop_customers": []}
    input_dir = write_tables(tmp_path / "in", **tables)
    assert cleaning.repair_orders(spark, input_dir, str(tmp_path)).count() == 0
    baseline = read_report(tmp_path, "repair_orders")["baseline"]
    assert baseline["orphans"] == len(tables["shop_orders"])


def test_completed_output_is_not_overwritten(spark, awkward_dir, tmp_path):
    gaps.drop_nulls(spark, awkward_dir, str(tmp_path))
    with pytest.raises(FileExistsError):
        gaps.drop_nulls(spark, awkward_dir, str(tmp_path))


def test_dataset_failure_is_isolated_and_recovered_on_rerun(spark, tmp_path, caplog):
    tables = awkward_tables.build_tables()
    output_dir = tmp_path / "out"
    contacts = tables.pop("contacts")
    input_dir = write_tables(tmp_path / "in", **tables)

    def run_and_get_scores():
        scorecard = clean_all_datasets(spark, input_dir, str(output_dir))
        return dict(scorecard.select("table_name", "score").collect())

    with caplog.at_level(logging.INFO, "tablewash"):
        first_scores = run_and_get_scores()
        first_files = list_data_files(output_dir)
    assert [table for table, score in first_scores.items() if score is None] == [
        "contacts"
    ]
    for entry in ("nulls: start", "step fill age", "nulls: end", "duplicates: failed"):
        assert entry in caplog.text

    write_tables(input_dir, contacts=contacts)
    second_scores = run_and_get_scores()
    second_files = list_data_files(output_dir)
    assert (
        second_scores == first_scores | {"contacts": second_scores["contacts"]}
        and second_scores["contacts"] > 0
    )
    assert set(first_files) < set(second_files)
    assert (run_and_get_scores(), list_data_files(output_dir)) == (
        second_scores,
        second_files,
    )

    write_tables(input_dir, people=[(10**6, "new", *[None] * 5)])
    assert run_and_get_scores() == second_scores | {"people": None}


@pytest.mark.parametrize(
    ("job", "options", "message"),
    [
        (clean_all_datasets, {"datasets": ["invoices"]}, "unknown dataset"),
        (profiles.profile_schema, {"tables": ["invoices"]}, "unknown table"),
        (profiles.profile_columns, {"columns": ["Email"]}, "unknown column"),
        (gaps.drop_nulls, {"column": "wage"}, "unknown column"),
        (gaps.fill_nulls, {"column": "age", "value": "old"}, "cannot fill"),
        (cleaning.clean_people, {"defaults": {"town": "Zug"}}, "unknown column"),
        (cleaning.clean_people, {"defaults": {"city": 0}}, "cannot fill"),
        (formats.cast_columns, {"targets": {"height": "int"}}, "unknown column"),
        (formats.cast_columns, {"targets": {"age": "decimal"}}, "unknown target type"),
        (customers.flag_outliers, {"columns": ["country"]}, "no range rule"),
        (orders.flag_by_rule, {"conditions": {"r": "quantity >"}}, "invalid rule"),
        (orders.flag_by_rule, {"conditions": {"r": "weight > 1"}}, "invalid rule"),
        (orders.flag_by_rule, {"conditions": {"r": "quantity + 1"}}, "invalid rule"),
        (
            orders.flag_by_rule,
            {"conditions": {"r": "max(quantity) > 1"}},
            "invalid rule",
        ),
    ],
)
def test_invalid_arguments_are_rejected(spark, awkward_dir, job, options, message):
    with pytest.raises(ValueError, match=message):
        job(spark, awkward_dir, **options)


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        (["id AS message_id"], "lacks the column"),
        (["id AS message_id", "id AS body"], "should hold"),
    ],
)
def test_load_table_rejects_schema_mismatch(spark, tmp_path, columns, message):
    spark.range(1).selectExpr(*columns).write.parquet(
        str(tmp_path / "action_messages.parquet")
    )
    with pytest.raises(ValueError, match=message):
        load_table(spark, str(tmp_path), "action_messages")


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "clean_contacts: Remove exact" in capsys.readouterr().out
    command = [
        "run",
        "preview_rows",
        awkward_dir,
        str(tmp_path),
        "--set",
        "table=contacts",
    ]
    assert cli.main([*command, "--set", "rows=2"]) == 2
    assert cli.main([*command, "--set", "n=2"]) == 0
    assert [row["id"] for row in read_table(tmp_path / "preview_rows", "result")] == [
        -10,
        -9,
    ]
    assert (
        cli.main(
            ["run", "clean_all_datasets", str(tmp_path / "nowhere"), str(tmp_path)]
        )
        == 1
    )

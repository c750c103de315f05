"""Model-based repairs: held-out accuracy, test label leakage, and edge cases."""

import itertools
import math
import statistics
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from tablewash.jobs import learned
from tablewash.learning import matching
from tablewash.operators.graph import connected_components
from tests.support import (
    NAN,
    assert_same_rows,
    read_report,
    read_table,
    collect_sorted_rows,
    write_tables,
)


def read_rows_by_key(data_dir, table, key="id"):
    return {row[key]: row for row in read_table(data_dir, table)}


def replace_test_labels(rows, column, value):
    def is_test_row(key, label):
        return key % 5 == 0 and label is not None and label == label

    relabelled = [
        row | {column: value} if is_test_row(k, row[column]) else row
        for k, row in rows.items()
    ]
    return [tuple(row.values()) for row in relabelled]


def test_salary_imputation_beats_median_baseline_without_leakage(
    spark, medium_dir, tmp_path
):
    people = read_rows_by_key(medium_dir, "people")
    result_df = learned.learn_salary_fill(spark, medium_dir, str(tmp_path))
    rows = result_df.collect()
    median = statistics.median(
        people[r.id]["salary"] for r in rows if r.role == "train"
    )
    test_results = [
        (people[r.id]["salary"], r.predicted) for r in rows if r.role == "test"
    ]
    mae = statistics.mean(abs(salary - predicted) for salary, predicted in test_results)
    assert mae < 0.5 * statistics.mean(
        abs(salary - median) for salary, _ in test_results
    )
    metrics = read_report(tmp_path, "learn_salary_fill")["held_out"]
    assert metrics["mean_absolute_error"] == pytest.approx(mae)

    relabelled = replace_test_labels(people, "salary", 1.0)
    rerun_df = learned.learn_salary_fill(
        spark, write_tables(tmp_path / "in", people=relabelled)
    )
    assert collect_sorted_rows(
        rerun_df.select("id", "predicted")
    ) == collect_sorted_rows(result_df.select("id", "predicted"))


def test_department_imputation_beats_mode_baseline_without_leakage(
    spark, medium_dir, tmp_path
):
    people = read_rows_by_key(medium_dir, "people")
    result_df = learned.learn_department_fill(spark, medium_dir, str(tmp_path))
    rows = result_df.collect()
    train_counts = Counter(
        people[r.id]["department"] for r in rows if r.role == "train"
    )
    test_results = [
        (people[r.id]["department"], r.predicted) for r in rows if r.role == "test"
    ]
    accuracy = statistics.mean(
        actual == predicted for actual, predicted in test_results
    )
    baseline = statistics.mean(
        actual == train_counts.most_common(1)[0][0] for actual, _ in test_results
    )
    assert accuracy > baseline + 0.3
    assert {row.predicted for row in rows} <= train_counts.keys()
    assert read_report(tmp_path, "learn_department_fill")["held_out"] == pytest.approx(
        {"accuracy": accuracy, "accuracy_of_most_frequent": baseline}
    )

    relabelled = replace_test_labels(people, "department", "Elsewhere")
    rerun_df = learned.learn_department_fill(
        spark, write_tables(tmp_path / "in", people=relabelled)
    )
    assert collect_sorted_rows(
        rerun_df.select("id", "predicted")
    ) == collect_sorted_rows(result_df.select("id", "predicted"))


def test_imputation_covers_all_edge_case_rows(spark, awkward_dir):
    people = read_rows_by_key(awkward_dir, "people")
    salaries = learned.learn_salary_fill(spark, awkward_dir).collect()
    departments = learned.learn_department_fill(spark, awkward_dir).collect()
    assert all(math.isfinite(row.predicted) for row in salaries)
    for rows, column in ((salaries, "salary"), (departments, "department")):
        assert sorted(row.id for row in rows) == sorted(people)
        for key, role, predicted, filled in rows:
            assert predicted is not None
            assert filled == (predicted if role == "missing" else people[key][column])


@pytest.mark.parametrize(
    ("train", "salary", "department"),
    [
        ([], 0.0, "Unknown"),
        ([(1, "a", None, -3.0, "", None, NAN)], -3.0, ""),
        ([(1, "a", 30.0, 100.0, "it's", "Zug", 0.5)], 100.0, "it's"),
    ],
)
def test_imputation_with_empty_or_single_row_training_set(
    spark, tmp_path, train, salary, department
):
    non_train_rows = [
        (5, "test", 30.0, 9.0, "Sales", "Zug", 0.5),
        (6, "gaps", None, NAN, None, None, None),
    ]
    data_dir = write_tables(tmp_path, people=train + non_train_rows)
    assert {
        row.predicted for row in learned.learn_salary_fill(spark, data_dir).collect()
    } == {salary}
    predictions = learned.learn_department_fill(spark, data_dir).collect()
    assert {row.predicted for row in predictions} == {department}


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_salary_regression_matches_numpy(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows_by_department = {}
    expected = []
    for row in read_table(data_dir, "people"):
        values = np.array([row["age"], row["salary"]], dtype=float)
        if (
            row["department"] is not None
            and np.isfinite(values).all()
            and row["salary"] > 0
        ):
            rows_by_department.setdefault(row["department"], []).append(
                (row["id"], *values.tolist())
            )
    for department, rows in rows_by_department.items():
        _, ages, salaries = zip(*rows)
        if len(rows) >= 20 and len(set(ages)) > 1:
            model = np.poly1d(np.polyfit(ages, np.log(salaries), 1))
            for key, age, salary in rows:
                predicted = math.exp(model(age))
                expected.append(
                    (
                        key,
                        department,
                        salary,
                        predicted,
                        not 0.5 <= salary / predicted <= 2,
                    )
                )
    assert_same_rows(learned.learn_salary_outliers(spark, data_dir).collect(), expected)


def test_contact_matching_is_accurate_and_symmetric_without_leakage(
    spark, medium_dir, tmp_path
):
    pairs = read_rows_by_key(medium_dir, "pair_reviews", "pair_id")
    scored_df = learned.learn_contact_matches(spark, medium_dir, str(tmp_path))
    held_out = scored_df.filter("role = 'test'").collect()
    test_results = [
        (pairs[row.pair_id]["same_person"], row.is_match) for row in held_out
    ]
    assert (
        statistics.mean(actual == predicted for actual, predicted in test_results)
        >= 0.92
    )
    metrics = read_report(tmp_path, "learn_contact_matches")["held_out"]
    assert metrics["precision"] == pytest.approx(
        statistics.mean(a for a, p in test_results if p)
    )
    assert metrics["recall"] == pytest.approx(
        statistics.mean(p for a, p in test_results if a)
    )

    relabelled = replace_test_labels(pairs, "same_person", False)
    swapped_dir = write_tables(
        tmp_path / "other",
        pair_reviews=[
            (key, right, left, label) for key, left, right, label in relabelled
        ],
        contacts=[tuple(row.values()) for row in read_table(medium_dir, "contacts")],
    )
    assert collect_sorted_rows(
        learned.learn_contact_matches(spark, swapped_dir)
    ) == collect_sorted_rows(scored_df)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_every_pair_of_known_contacts_gets_a_probability(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    contacts = read_rows_by_key(data_dir, "contacts")
    pairs = read_rows_by_key(data_dir, "pair_reviews", "pair_id")
    valid_pair_ids = [
        key
        for key, p in pairs.items()
        if {p["left_id"], p["right_id"]} <= contacts.keys()
    ]
    rows = learned.learn_contact_matches(spark, data_dir).collect()
    assert sorted(row.pair_id for row in rows) == sorted(valid_pair_ids)
    assert all(0 <= row.probability <= 1 for row in rows)
    deduped_rows = learned.dedup_contacts_learned(spark, data_dir).collect()
    assert sum(row.n_contacts for row in deduped_rows) == len(contacts)


def test_contact_clusters_agree_with_held_out_labels(spark, medium_dir, tmp_path):
    deduped_rows = learned.dedup_contacts_learned(
        spark, medium_dir, str(tmp_path)
    ).collect()
    members = read_table(tmp_path / "dedup_contacts_learned", "persons")
    person_ids = {row["id"]: row["person_id"] for row in members}
    assert person_ids.keys() == read_rows_by_key(medium_dir, "contacts").keys()
    assert {row.id: row.n_contacts for row in deduped_rows} == Counter(
        person_ids.values()
    )
    agreements = [
        (person_ids[left] == person_ids[right]) == label
        for key, left, right, label in map(
            dict.values, read_table(medium_dir, "pair_reviews")
        )
        if key % 5 == 0
        and label is not None
        and left in person_ids
        and right in person_ids
    ]
    assert statistics.mean(agreements) >= 0.92


def test_shared_email_yields_few_candidate_pairs_without_missing_duplicates(
    spark, tmp_path
):
    # Synthetic contacts: 500 people with two records each, all sharing one email address.
    timestamp = datetime(2025, 1, 1, 12)
    contacts = [
        (n, f"Guest {n // 2}", "desk@x.test", None, None, None, timestamp)
        for n in range(1000)
    ]
    df = spark.read.parquet(
        f"{write_tables(tmp_path, contacts=contacts)}/contacts.parquet"
    )
    groups = (
        matching.build_candidate_groups(matching.build_match_profiles(df))
        .select("members.id")
        .collect()
    )
    pairs = [pair for (ids,) in groups for pair in itertools.combinations(ids, 2)]
    assert set(pairs) >= {(n, n + 1) for n in range(0, 1000, 2)}
    assert len(pairs) < 1500


def test_links_duplicates_when_their_only_block_starts_with_non_matches(
    spark, tmp_path
):
    # Synthetic contacts that share only a phone number; two names are one-letter typos of a third.
    names = [
        "Odo Stranger",
        "Ulla Other",
        "Mira Kite",
        "Yann Lodger",
        "Mira Kate",
        "Myra Kite",
    ]
    contacts = [
        (n, name, None, None, "5550001234", None, None) for n, name in enumerate(names)
    ]
    df = spark.read.parquet(
        f"{write_tables(tmp_path, contacts=contacts)}/contacts.parquet"
    )
    name_matcher = matching.Matcher([[0.0, -5.0, 5.0, 5.0], *[[0.0] * 4] * 4])
    groups_df = matching.build_candidate_groups(matching.build_match_profiles(df))
    edges_df = matching.link_matches(groups_df, name_matcher, threshold=0.5)
    assert collect_sorted_rows(connected_components(edges_df)) == [(4, 2), (5, 2)]


def test_department_imputation_handles_high_cardinality_labels(
    spark, tmp_path, no_broadcast
):
    people = [
        (n, "p", 30.0, 100.0, f"d{n // 10}", f"c{n // 10}", 0.5) for n in range(3000)
    ]
    data_dir = write_tables(tmp_path / "in", people=people)
    learned.learn_department_fill(spark, data_dir, str(tmp_path))
    metrics = read_report(tmp_path, "learn_department_fill")["held_out"]
    assert metrics == pytest.approx(
        {"accuracy": 1.0, "accuracy_of_most_frequent": 1 / 300}
    )

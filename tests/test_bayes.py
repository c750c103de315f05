"""Tests for the Bayes classifier against brute-force class scoring, using synthetic staff data."""

import random

import pytest

from tablewash.learning.bayes import fit_bayes
from tests.support import create_dataframe, session_setting

SCHEMA = "id bigint, department string, pay double, age double, city string"
BIN_WIDTHS = {"pay": 1.0, "age": 10.0}


def make_imbalanced_staff_rows():
    """Generate rows whose minority class is separable only by city and age combined."""
    rng = random.Random(0)
    profiles = (
        [("Sales", 30, "Zug")] * 300
        + [("Legal", 60, "Bern")] * 200
        + [("Lab", 60, "Zug")] * 20
    )
    return [
        (n, department, rng.uniform(-0.4, 0.4), age + rng.uniform(-3, 3), city)
        for n, (department, age, city) in enumerate(profiles)
    ]


def predict_brute_force(model, rows):
    classes = model.classes.select("_label", "_share", "_curves").collect()
    counts = {(city, label): n for city, label, n in model.category_counts.collect()}

    def score_class(row, label, prior, distributions):
        score = 20 * prior + counts.get((row.city, label), 0)
        for feature in BIN_WIDTHS:
            if row[feature] is not None:
                center, scale = distributions[feature]
                score /= scale * (1 + ((row[feature] - center) / scale) ** 2 / 3) ** 2
        return score, label

    return [
        max(score_class(row, *class_params) for class_params in classes)[1]
        for row in rows
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_predicts_most_probable_class_when_no_single_feature_ranks_it_first(
    spark, broadcast_limit
):
    inputs = [
        (pay, age, city)
        for pay in (None, 0.0, 1e9)
        for age in (None, 30.0, 45.0, 60.0)
        for city in (None, "Zug", "Nowhere")
    ]
    unlabeled_rows = [(1000 + n, None, *features) for n, features in enumerate(inputs)]
    staff_df = create_dataframe(
        spark, SCHEMA, make_imbalanced_staff_rows() + unlabeled_rows
    )
    model = fit_bayes(staff_df, "department", BIN_WIDTHS, "city")
    with session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit
    ):
        rows = model.predict(staff_df, "id", "predicted").collect()
    assert len(rows) == staff_df.count()
    assert {row.predicted for row in rows if row.department == "Lab"} == {"Lab"}
    assert [row.predicted for row in rows] == predict_brute_force(model, rows)

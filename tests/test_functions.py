"""Tests for column functions against Python reference implementations and edge cases."""

import random
import re
from datetime import date, datetime

import pytest

from tablewash.functions import dates, money, numbers, phones, text
from tests import awkward_tables
from tests.support import INF, NAN, normalize_rows, evaluate_column_function

# Supported date formats, in order of precedence.
STRPTIME_FORMATS = (
    "%Y-%m-%d",
    "%d-%m-%Y",
    "%m/%d/%Y",
    "%d/%m/%Y",
    "%b %d %Y",
    "%B %d %Y",
    "%d %b %Y",
    "%d %B %Y",
    "%Y%m%d",
)


def assert_function_outputs(spark, function, cases, input_type="string"):
    assert (
        dict(
            zip(
                cases,
                evaluate_column_function(spark, function, list(cases), input_type),
            )
        )
        == cases
    )


def parse_date_in_python(value, formats=STRPTIME_FORMATS):
    if value is None or not value.isascii() or re.fullmatch(r"\s*\d{1,7}\s*", value):
        return None
    for date_format in formats:
        try:
            return datetime.strptime(value.strip(), date_format).date()
        except ValueError:
            pass
    return None


@pytest.fixture(scope="module")
def date_texts():
    rng = random.Random(1)
    days = [
        "0",
        "00",
        "1",
        "01",
        "2",
        "02",
        "9",
        "10",
        "11",
        "12",
        "13",
        "29",
        "30",
        "31",
        "32",
    ]
    months = [*days, "Feb", "MAY", "june", "Sept", "September"]
    years = ["0000", "0001", "1900", "2000", "2023", "21"]
    date_strings = []
    for _ in range(6000):
        day = rng.choice(days)
        month = rng.choice(months)
        year = rng.choice(years)
        parts = rng.choice([(year, month, day), (day, month, year), (month, day, year)])
        date_strings.append(rng.choice(["-", "/", " ", ""]).join(parts))
    return date_strings + awkward_tables.DATES


def test_parse_date_matches_python(spark, date_texts):
    parsed = evaluate_column_function(
        spark,
        lambda value: dates.parse_date(text.normalize_whitespace(value)),
        date_texts,
    )
    assert parsed == [parse_date_in_python(value) for value in date_texts]


def test_date_is_ambiguous_when_month_first_and_day_first_parses_differ(
    spark, date_texts
):
    candidate_sets = [
        {parse_date_in_python(t, ["%m/%d/%Y"]), parse_date_in_python(t, ["%d/%m/%Y"])}
        for t in date_texts
    ]
    expected = [len(candidates - {None}) == 2 for candidates in candidate_sets]
    assert any(expected)
    assert (
        evaluate_column_function(spark, dates.is_ambiguous_date, date_texts) == expected
    )


def test_date_formats_can_be_extended(spark):
    formats = (*dates.DATE_FORMATS, "yyyy/M/d", "d.M.yyyy")
    cases = {
        "2023/08/30": date(2023, 8, 30),
        "1.2.2020": date(2020, 2, 1),
        "1x2x2020": None,
    }
    assert_function_outputs(
        spark, lambda value: dates.parse_date(value, formats), cases
    )
    with pytest.raises(ValueError, match="unsupported field 'HH'"):
        evaluate_column_function(
            spark, lambda value: dates.parse_date(value, ["yyyy HH"]), []
        )


def test_round_to_cents_matches_python(spark):
    rng = random.Random(2)
    values = [n / 1000 for n in range(-3000, 3000)] + [n / 8 for n in range(100)]
    values += [
        round(rng.uniform(0, 1e5), 2) * rate for rate in (0.012, 1.08, 1.27) * 3000
    ]
    values += [
        rng.uniform(1, 10) * 10.0**power for power in range(-5, 20) for _ in range(200)
    ]
    values += [2.675, 5e-324, 1.7e308, 2.0**53 / 100, INF, -INF, NAN]
    rounded = evaluate_column_function(spark, numbers.round_to_cents, values, "double")
    assert normalize_rows(enumerate(rounded)) == normalize_rows(
        enumerate(round(v, 2) for v in values)
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {"+7": 7.0, "07.": 7.0, ".5": 0.5, "1E3": 1000.0, "\t-2.5\n": -2.5}
    invalid_inputs = [
        None,
        "",
        ".",
        "1,200",
        "7d",
        "1f",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "1 2",
        "٤",
    ]
    assert_function_outputs(
        spark, numbers.parse_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_truncation_is_exact_up_to_64_bits(spark):
    cases = {
        "12.7": 12,
        "-2.7": -2,
        "-.5": 0,
        "4.19e1": 41,
        "0.99999999999999999999": 0,
        "9007199254740993": 2**53 + 1,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1e19": None,
    }
    assert_function_outputs(spark, numbers.parse_truncated, cases)
    boundary_cases = {
        2.0**63: None,
        -(2.0**63): -(2**63),
        -1e19: None,
        INF: None,
        -INF: None,
        NAN: None,
    }
    assert_function_outputs(spark, numbers.truncate, boundary_cases, "double")


@pytest.mark.parametrize(
    ("price", "extracted", "stripped"),
    [
        ("-$5.00", -5.0, 5.0),
        ("$1,234.50", 1234.5, 1234.5),
        ("Rs.300", 300.0, 0.3),
        ("Rs.12.50", 12.5, None),
        ("$.50", 0.5, 0.5),
        ("$7.", 7.0, 7.0),
        ("3-pack", 3.0, 3.0),
        ("t.b.d.", None, None),
        (None, None, None),
    ],
)
def test_price_parsing(spark, price, extracted, stripped):
    assert_function_outputs(spark, money.extract_amount, {price: extracted})
    assert_function_outputs(spark, money.strip_amount, {price: stripped})


def test_amounts_are_formatted_with_two_decimals(spark):
    cases = {
        2.675: "2.68",
        -0.004: "0.00",
        -0.005: "-0.01",
        1e40: f"1{'0' * 40}.00",
        INF: None,
    }
    assert_function_outputs(spark, money.format_amount, cases, "double")


def test_phone_normalization_validation_and_match_keys(spark):
    normalization_cases = {
        "+99 (055) 501-0123": "0555010123",
        "12-345": "12345",
        "abc": "",
        "٥": "",
        None: "",
    }
    assert_function_outputs(spark, phones.bare_phone, normalization_cases)
    assert_function_outputs(
        spark,
        phones.is_bad_phone,
        {"5550100123": False, "5550100123\n": True, None: False},
    )
    key_cases = {
        "555-010-0123": "5550100123",
        "1 0000000000": None,
        "555": None,
        None: None,
    }
    assert_function_outputs(spark, phones.phone_key, key_cases)


def test_text_match_keys_and_value_patterns(spark):
    assert_function_outputs(
        spark,
        text.name_key,
        {"LEE,  Ann": "ann lee", "Ann Lee": "ann lee", " - ": None},
    )
    assert_function_outputs(
        spark, text.email_key, {" É@X.test": " é@x.test", "none": None, None: None}
    )
    assert_function_outputs(
        spark, text.value_shape, {"Jun 7 2021": "a 9 9999", "é9\n": "é9\n", "": ""}
    )

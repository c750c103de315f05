"""Action message decoding, validated against Python's JSON parser."""

import json
import random
import re
from decimal import Decimal

from tablewash.jobs import actions
from tablewash.operators.messages import ACTION_TYPES, decode_actions
from tests.support import (
    create_dataframe,
    read_report,
    read_table,
    collect_sorted_rows,
    write_tables,
)

TEXT_FIELDS = [
    "table",
    "column",
    "strategy",
    "format",
    "target_type",
    "rule",
    "ref_table",
]
ID_FIELDS = ["row_id", "id1", "id2"]

# Synthetic JSON field values, both valid and malformed, used to generate test messages.
RAW_JSON_VALUES = [
    *(
        "null",
        "true",
        "7",
        "-7",
        "7.0",
        "7.5",
        "1e2",
        "07",
        "NaN",
        "9223372036854775807",
        "1e999",
    ),
    *(
        "9223372036854775808",
        '"7"',
        '"-7"',
        '"7.5"',
        '""',
        '"age"',
        '"null"',
        r'"café"',
    ),
    *(
        r'"\q"',
        '"a\tb"',
        "'age'",
        "[]",
        "[7]",
        "[1,]",
        "{}",
        '{"row_id": "x"}',
        '{"a": 1, "a": 2}',
    ),
    *('"done"', '"Done"', '["done"]', '"`"'),
]


def parse_integer(value):
    if isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value):
        value = Decimal(value)
    if not isinstance(value, Decimal) or not -(2**63) <= value < 2**63 or value % 1:
        raise ValueError(value)
    return int(value)


def decode_in_python(body):
    null_fields = (None,) * 6
    text = re.sub("```", "", re.sub("```json", "", body or ""))
    try:
        message = json.loads(
            text, parse_int=Decimal, parse_float=Decimal, parse_constant=int
        )
    except ValueError:
        return ("malformed", *null_fields)
    if not isinstance(message, dict) or message.get("action_type") not in ACTION_TYPES:
        return ("invalid", *null_fields)
    text_values = [message.get(name) for name in TEXT_FIELDS]
    if not all(text is None or isinstance(text, str) for text in text_values):
        return ("invalid", *null_fields)
    try:
        ids = [
            None if message.get(n) is None else parse_integer(message[n])
            for n in ID_FIELDS
        ]
    except ValueError:
        return ("invalid", *null_fields)
    return ("valid", message["action_type"], *text_values[:2], *ids)


def assert_matches_python_decoder(spark, data_dir):
    bodies = {
        row["message_id"]: row["body"]
        for row in read_table(data_dir, "action_messages")
    }
    decoded = collect_sorted_rows(actions.decode_action_messages(spark, data_dir))
    assert len(decoded) == len(bodies)
    for message_id, *actual in decoded:
        assert tuple(actual) == decode_in_python(bodies[message_id]), bodies[message_id]


def test_sample_messages(spark, medium_dir, empty_dir):
    assert_matches_python_decoder(spark, medium_dir)
    assert_matches_python_decoder(spark, empty_dir)


def test_fuzzed_messages(spark, tmp_path):
    rng = random.Random(9)
    field_names = [
        "action_type",
        "Column",
        "value",
        "extra",
        *TEXT_FIELDS[:3],
        *ID_FIELDS,
    ]
    wrappers = ["{}"] * 12 + [" {}\n", "```json\n{}\n```", "```{}", "{} thanks"]
    wrappers += ["{0}{0}", "{0},{0}", "[{}]", "{}]", '{},"x"]', "Run {}", "{} // note"]
    bodies = [None, "", " ", "```", *RAW_JSON_VALUES]
    for _ in range(4000):
        fields = [f'"action_type": "{rng.choice(ACTION_TYPES)}"']
        fields += [
            f'"{rng.choice(field_names)}": {rng.choice(RAW_JSON_VALUES)}'
            for _ in range(rng.randrange(3))
        ]
        body = rng.choice(wrappers).format(
            "{" + ", ".join(rng.sample(fields, len(fields))) + "}"
        )
        bodies.append(body[: rng.randrange(len(body))] if rng.random() < 0.05 else body)
    assert_matches_python_decoder(
        spark, write_tables(tmp_path, action_messages=list(enumerate(bodies)))
    )


def test_writes_valid_actions_and_quarantines_malformed_messages(spark, tmp_path):
    valid_body = '{"action_type": "fill_nulls", "column": "age", "value": 2.5, "rule": "age > 1"}'
    data_dir = write_tables(
        tmp_path / "in",
        action_messages=[(1, valid_body), (1, valid_body), (2, "{oops")],
    )
    actions.decode_action_messages(spark, data_dir, str(tmp_path))
    (action,) = read_table(tmp_path / "decode_action_messages", "actions")
    (rejected,) = read_table(tmp_path / "decode_action_messages", "quarantine")
    assert (action["column_name"], action["value"], action["rule"]) == (
        "age",
        "2.5",
        "age > 1",
    )
    assert (rejected["body"], rejected["status"]) == ("{oops", "malformed")
    counts = read_report(tmp_path, "decode_action_messages")["messages"]
    assert counts == {"n_rows": 2, "valid": 1, "invalid": 0, "malformed": 1}


def test_edits_are_applied_in_message_order(spark, tmp_path):
    def make_fix(row_id, value, **overrides):
        cell = {"column": "age", "row_id": row_id}
        return {"action_type": "fix_outlier", **cell, "value": value, **overrides}

    def make_merge(keep_id, drop_id, **overrides):
        return {"action_type": "merge_rows", "id1": keep_id, "id2": drop_id} | overrides

    cases = [
        (make_fix(1, 50), "superseded"),
        (make_fix(1, "41.5", table="shop_customers"), "applied"),
        (make_fix(1, "old"), "bad_value"),
        (make_fix(2, None), "applied"),
        (make_fix(9, 1), "unknown_row"),
        (make_fix(1, 1, column="name"), "unknown_column"),
        (make_merge(1, 2), "merged"),
        (make_merge(2, 3), "not_found"),
        (make_merge(1, 3, table="people"), "wrong_table"),
        (make_merge(1, None), "incomplete"),
    ]
    bodies = [json.dumps(action) for action, _ in cases] + [
        '{"action_type": "done"}',
        "{oops",
    ]
    data_dir = write_tables(
        tmp_path / "in",
        action_messages=list(enumerate(bodies))[::-1] * 2,
        shop_customers=[(key, None, 999.0, None, None, None) for key in (1, 2, 3)],
        contacts=[(key, *[None] * 6) for key in (1, 2, 3)],
    )
    outcomes_df = actions.apply_action_edits(spark, data_dir, str(tmp_path))
    expected = [
        (n, action["action_type"], status) for n, (action, status) in enumerate(cases)
    ]
    assert collect_sorted_rows(outcomes_df) == expected
    output_dir = tmp_path / "apply_action_edits"
    ages = {row["id"]: row["age"] for row in read_table(output_dir, "shop_customers")}
    assert ages == {1: 41.5, 2: None, 3: 999.0}
    assert sorted(row["id"] for row in read_table(output_dir, "contacts")) == [1, 3]


def test_ids_parse_losslessly_and_value_accepts_any_valid_json(spark, tmp_path):
    nested_json = '[{"a": "]", "b":' * 550 + "-1.5e3" + "}]" * 550
    cases = {
        '"row_id": 9007199254740993.0': ("valid", 9007199254740993),
        '"row_id": -922337203685477580800e-2': ("valid", -(2**63)),
        '"row_id": "0.0012e4"': ("valid", 12),
        '"row_id": 0e-99999999999': ("valid", 0),
        '"row_id": 1e-30': ("invalid", None),
        '"row_id": "1e-30"': ("invalid", None),
        '"row_id": 7.00000000000000000001': ("invalid", None),
        '"row_id": 1e99999999999': ("invalid", None),
        '"row_id": "~7"': ("invalid", None),
        '"row_id": 7, "value": ' + "9" * 1200: ("valid", 7),
        f'"value": {nested_json}, "row_id": 7': ("valid", 7),
        f'"value": {nested_json.replace("-1.5e3", "01")}': ("malformed", None),
        f'"column": {nested_json}': ("invalid", None),
        "7: 7": ("malformed", None),
    }
    bodies = [f'{{"action_type": "fix_outlier", {fields}}}' for fields in cases]
    bodies += ["9" * 1200, nested_json]
    data_dir = write_tables(tmp_path, action_messages=list(enumerate(bodies)))
    decoded = (
        actions.decode_action_messages(spark, data_dir).orderBy("message_id").collect()
    )
    expected = [*cases.values(), ("invalid", None), ("invalid", None)]
    assert [(row.status, row.row_id) for row in decoded] == expected


def test_value_field_preserves_original_text(spark):
    values = ["0.10000000000000000001", '{"a~":[1.50,"~2",true,"\\"~"]}', "false"]
    bodies = [
        (f'{{"action_type": "done", "value": {value}}}',)
        for value in [*values, '"~3~"']
    ]
    decoded_df = decode_actions(create_dataframe(spark, "body string", bodies), "body")
    assert [row.value for row in decoded_df.collect()] == [*values, "~3~"]


def test_fractional_ids_leave_rows_unchanged(spark, tmp_path):
    bodies = [
        '{"action_type": "fix_outlier", "column": "age", "row_id": 7.00000000000000000001}',
        '{"action_type": "merge_rows", "id1": 7, "id2": 1e-30}',
    ]
    data_dir = write_tables(
        tmp_path / "in",
        action_messages=list(enumerate(bodies)),
        shop_customers=[(7, None, 999.0, None, None, None)],
        contacts=[(key, *[None] * 6) for key in (0, 7)],
    )
    assert actions.apply_action_edits(spark, data_dir, str(tmp_path)).count() == 0
    for table in ("shop_customers", "contacts"):
        assert read_table(tmp_path / "apply_action_edits", table) == read_table(
            data_dir, table
        )

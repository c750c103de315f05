"""Action log replay, validated against a sequential Python reference implementation."""

import json
import random
from unittest.mock import patch

import pytest

from tablewash.jobs.actions import replay_action_log
from tablewash.plans import replay
from tests.support import (
    normalize_rows,
    read_report,
    read_table,
    collect_sorted_rows,
    write_tables,
)

EXCHANGE_RATES = {"USD": 1.0, "EUR": 1.08, "INR": 0.012}


def generate_random_tables(rng):
    def pick(*values):
        return rng.choice(values)

    people = [
        (n, "p", pick(None, 30.0), 1.0, "d", pick(None, "c", "c"), 0.5)
        for n in range(30)
    ]
    contacts = [
        (n, "c", pick("A", "a") + str(n // 3), None, None, 1.0, None) for n in range(60)
    ]
    customers = [
        (n, "c", pick(None, 30.5), "US", pick(*EXCHANGE_RATES), 10.125)
        for n in range(6)
    ]
    orders = [
        (n, n % 8, "x", pick(None, "$2.50", "3"), 1, None, None) for n in range(20)
    ]
    return dict(
        people=people, contacts=contacts, shop_customers=customers, shop_orders=orders
    )


def generate_random_action(rng, rare_index):
    """Return a random action message and the name of its target table."""
    fix = {
        "column": rng.choice(["age", "balance", "balance"]),
        "row_id": rng.randrange(7),
    }
    fix["value"] = rng.choice([1.005, 2.5, 2.499, None])
    common_actions = [
        *[("fix_outlier", "shop_customers", fix)] * 6,
        *[
            (
                "merge_rows",
                "contacts",
                {"id1": rng.randrange(62), "id2": rng.randrange(62)},
            )
        ]
        * 2,
        ("fill_nulls", "people", {"column": "city", "value": f"town {rng.random()}"}),
        ("fill_nulls", "people", {"column": "age", "value": rng.choice([35, "old"])}),
        ("drop_nulls", "people", {"column": "age"}),
        ("deduplicate", "contacts", {"strategy": "Exact", "table": ""}),
        ("normalize_column", "shop_customers", {"format": "usd"}),
        ("cast_column", "shop_orders", cast("shop_orders", "price", rng)),
        ("remove_orphans", "shop_orders", {}),
        ("inspect", "invoices", {"table": "invoices"}),
        ("done", "shop_customers", {}),
    ]
    rare_actions = [
        ("normalize_column", "contacts", {"column": "email", "format": "lowercase"}),
        ("cast_column", "shop_customers", cast("shop_customers", fix["column"], rng)),
    ]
    action_type, table, fields = (
        rare_actions[rare_index % 2] if rare_index else rng.choice(common_actions)
    )
    return {"action_type": action_type, **fields}, table


def cast(table, column, rng):
    return {
        "table": table,
        "column": column,
        "target_type": rng.choice(["int", "float"]),
    }


def apply_action_in_python(action, rows, int_columns):
    """Return the rows after applying the action, or None if it fails."""
    action_type, column, value = (
        action["action_type"],
        action.get("column"),
        action.get("value"),
    )
    keys = [row.get("id") for row in rows]
    if action_type == "fix_outlier":
        value = int(value) if value and column in int_columns else value
        fixed = [
            row | {column: value} if row["id"] == action["row_id"] else row
            for row in rows
        ]
        return fixed if action["row_id"] in keys else None
    if action_type == "merge_rows":
        merged = [row for row in rows if row["id"] != action["id2"]]
        return merged if action["id1"] in keys and action["id2"] in keys else None
    if action_type == "fill_nulls":
        return (
            None
            if value == "old"
            else [row | {column: row[column] or value} for row in rows]
        )
    if action_type == "drop_nulls":
        return [row for row in rows if row[column] is not None]
    if action_type == "deduplicate":
        return sorted(
            {row["email"]: row for row in rows[::-1]}.values(),
            key=lambda row: row["id"],
        )
    if action_type == "remove_orphans":
        return [row for row in rows if row["customer_id"] < 6]
    if action_type == "cast_column":
        numbers = [row[column] and float(str(row[column]).strip("$")) for row in rows]
        int_columns.discard(column)
        if action["target_type"] == "int":
            int_columns.add(column)
            numbers = [int(number or 0) for number in numbers]
        return [row | {column: number} for row, number in zip(rows, numbers)]
    if column == "email":
        return [row | {"email": row["email"].lower()} for row in rows]
    if action_type == "normalize_column":
        int_columns.discard("balance")
        amounts = [
            r["balance"] and round(r["balance"] * EXCHANGE_RATES[r["currency"]], 2)
            for r in rows
        ]
        return [
            row | {"currency": "USD", "balance": usd} for row, usd in zip(rows, amounts)
        ]
    return rows


@pytest.mark.parametrize(
    ("seed", "n_rare", "n_age_casts", "max_passes"),
    [(1, 0, 0, 10), (2, 4, 0, 18), (3, 0, 80, 18)],
)
def test_replay_matches_sequential_execution_within_max_passes(
    spark, tmp_path, seed, n_rare, n_age_casts, max_passes
):
    rng = random.Random(seed)
    rare_indices = {90 * n: n for n in range(1, n_rare + 1)}
    action_log = [
        generate_random_action(rng, rare_indices.get(message_id))
        for message_id in range(500)
    ]
    age_cast = {"action_type": "cast_column", "column": "age", "target_type": "int"}
    for message_id in rng.sample(range(len(action_log)), n_age_casts):
        action_log[message_id] = age_cast, "shop_customers"
    messages = [
        (message_id, json.dumps(action))
        for message_id, (action, _) in enumerate(action_log)
    ]
    messages += [*messages[:40], (-1, "{oops")]
    data_dir = write_tables(
        tmp_path / "in", action_messages=messages[::-1], **generate_random_tables(rng)
    )

    tables = {name: read_table(data_dir, name) for name in generate_random_tables(rng)}
    expected, int_columns = [], set()
    for message_id, (action, name) in enumerate(action_log):
        before = tables.get(name)
        after = (
            None
            if before is None
            else apply_action_in_python(action, before, int_columns)
        )
        affected = 0
        if after is not None:
            tables[name] = after
            affected = len(before) - len(after) or sum(
                a != b for a, b in zip(before, after)
            )
        n_rows = None if before is None else len(tables[name])
        expected.append(
            (
                message_id,
                action["action_type"],
                name,
                after is not None,
                affected,
                n_rows,
            )
        )

    original_repair = replay._Replay._repair
    with patch.object(
        replay._Replay, "_repair", autospec=True, side_effect=original_repair
    ) as repair_spy:
        assert (
            collect_sorted_rows(replay_action_log(spark, data_dir, str(tmp_path)))
            == expected
        )
    assert repair_spy.call_count <= max_passes
    output_dir = tmp_path / "replay_action_log"
    for name, rows in tables.items():
        written_rows = read_table(output_dir, name)
        assert normalize_rows(map(dict.values, written_rows)) == normalize_rows(
            map(dict.values, rows)
        )
    assert isinstance(read_table(output_dir, "shop_orders")[0]["price"], int) == (
        "price" in int_columns
    )
    assert [row["body"] for row in read_table(output_dir, "quarantine")] == ["{oops"]
    assert read_report(tmp_path, "replay_action_log")["nulls"]["issues_remaining"] == 0


def test_empty_log_returns_no_rows(spark, empty_dir):
    assert replay_action_log(spark, empty_dir).count() == 0

"""Parse and validate cleaning actions that clients send as JSON strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.functions.json_text import (
    is_json,
    json_any_value,
    json_string,
    json_bigint,
    strip_code_fences,
    with_json_members,
    limit_nesting_depth,
)
from tablewash.schema import require_text

# Supported values for a message's action_type.
ACTION_TYPES = (
    "fill_nulls",
    "drop_nulls",
    "deduplicate",
    "normalize_column",
    "cast_column",
    "remove_orphans",
    "flag_outliers",
    "fix_outlier",
    "inspect",
    "merge_rows",
    "join_inspect",
    "done",
)

# Optional fields that must be strings and integers, respectively.
_TEXT_FIELDS = (
    "column",
    "table",
    "strategy",
    "format",
    "target_type",
    "rule",
    "ref_table",
)
_ID_FIELDS = ("row_id", "id1", "id2")


def decode_actions(df: DataFrame, body_col: str) -> DataFrame:
    """Add a ``status`` and, for valid messages, ``action_type`` and the arguments as columns.

    Code fences are ignored. A body that is not exactly one strict JSON value is ``malformed``; one
    that is not a supported action with correctly typed arguments is ``invalid``. The ``table`` and
    ``column`` fields become ``table_name`` and ``column_name``. ``value`` accepts any type and is
    returned as a string.
    """
    require_text(df, body_col)
    json_text = F.col("_json")
    members = F.col("_members")
    typed_fields = {
        name: json_string(members[name]) for name in ("action_type", *_TEXT_FIELDS)
    }
    typed_fields |= {name: json_bigint(members[name]) for name in _ID_FIELDS}
    type_check_sql = " AND ".join(
        f"(_members.`{n}` IS NULL OR `{n}` IS NOT NULL)" for n in typed_fields
    )
    is_valid = F.col("action_type").isin(*ACTION_TYPES) & F.expr(type_check_sql)
    is_parseable = members.isNotNull() | is_json(json_text)
    status = (
        F.when(is_valid, "valid").when(is_parseable, "invalid").otherwise("malformed")
    )
    return (
        df.withColumn("_json", strip_code_fences(F.col(body_col)))
        .withColumn("_json", limit_nesting_depth(json_text))
        .transform(with_json_members, json_text, [*typed_fields, "value"], "_members")
        .withColumns({**typed_fields, "value": json_any_value(members["value"])})
        .withColumn("status", status)
        .select(
            *df.columns,
            "status",
            *(
                F.expr(f"if(status = 'valid', `{n}`, NULL) AS `{n}`")
                for n in (*typed_fields, "value")
            ),
        )
        .withColumnsRenamed({"table": "table_name", "column": "column_name"})
    )

"""DuckDB SQL for the outcomes of applying ``custom.WHOLESALE_RULES``."""


def _validation_cte(
    table: str,
    double_cols: str,
    is_incomplete: str,
    is_outlier: str,
    has_parents: str,
    has_missing: str,
) -> str:
    nan_replacements = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in double_cols.split()
    )
    return f"""
    judged_{table} AS (
        SELECT *, {has_missing} AS has_gap, CASE
            WHEN {is_incomplete} THEN 'incomplete' WHEN {is_outlier} THEN 'outlier'
            WHEN {has_parents} THEN 'kept' ELSE 'orphan' END AS fate
        FROM (SELECT * REPLACE ({nan_replacements}), count(*) AS copies FROM {table} GROUP BY ALL)
    )"""


def _has_valid_parent(column: str, parent_table: str, key: str) -> str:
    return f"{column} IN (SELECT {key} FROM judged_{parent_table} WHERE fate = 'kept')"


def _count_outcomes(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS rows_in,
        rows_in - count(*) AS n_duplicate,
        count(*) FILTER (fate = 'incomplete') AS n_incomplete,
        count(*) FILTER (fate = 'outlier') AS n_outlier,
        count(*) FILTER (fate = 'orphan') AS n_orphan,
        count(*) FILTER (fate = 'kept') AS rows_out,
        count(*) FILTER (fate = 'kept' AND has_gap) AS n_filled,
        coalesce((rows_out - n_filled) / nullif(rows_in, 0), 1) AS score
    FROM judged_{table}"""


_HAS_CUSTOMER = _has_valid_parent("o_custkey", "customer", "c_custkey")
_HAS_PARENTS = f"""
    {_has_valid_parent("l_orderkey", "orders", "o_orderkey")}
    AND {_has_valid_parent("l_partkey", "part", "p_partkey")}
    AND {_has_valid_parent("l_suppkey", "supplier", "s_suppkey")}"""
_LINEITEM_AMOUNT_COLUMNS = "l_quantity l_extendedprice l_discount l_tax"

_VALIDATION_RULES = [
    (
        "customer",
        "c_acctbal",
        "false",
        "c_acctbal > 9000",
        "true",
        "c_mktsegment IS NULL",
    ),
    ("supplier", "s_acctbal", "false", "s_acctbal > 9000", "true", "false"),
    ("part", "p_retailprice", "false", "false", "true", "false"),
    ("orders", "o_totalprice", "o_totalprice IS NULL", "false", _HAS_CUSTOMER, "false"),
    (
        "lineitem",
        _LINEITEM_AMOUNT_COLUMNS,
        "l_quantity IS NULL",
        "false",
        _HAS_PARENTS,
        "l_discount IS NULL",
    ),
]

WHOLESALE_CLEANING = f"""
WITH {", ".join(_validation_cte(*rules) for rules in _VALIDATION_RULES)}
{" UNION ALL ".join(_count_outcomes(table) for table, *_ in _VALIDATION_RULES)}
"""

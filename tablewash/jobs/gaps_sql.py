"""DuckDB SQL for the jobs in ``gaps``."""

from tablewash.functions.functions_sql import finite_or_null, nan_to_null, union_all

# Missing-value predicate for each tracked column of the `people` table.
MISSING_CONDITIONS = {
    "age": f"{nan_to_null('age')} IS NULL",
    "salary": f"{nan_to_null('salary')} IS NULL",
    "department": "department IS NULL",
    "city": "city IS NULL",
    "score": f"{nan_to_null('score')} IS NULL",
}
ROW_MISSING_COUNT = (
    "("
    + " + ".join(f"({is_missing})::INT" for is_missing in MISSING_CONDITIONS.values())
    + ")"
)

_DEFAULTS = {
    "age": 0,
    "salary": 0.0,
    "department": "Unknown",
    "city": "Unknown",
    "score": 0.0,
}
_IS_INCOMPLETE = f"({ROW_MISSING_COUNT} > 0 OR name IS NULL)"

FIND_NULL_CELLS = union_all(
    *(
        f"SELECT id, '{name}' AS column_name FROM people WHERE {is_missing}"
        for name, is_missing in MISSING_CONDITIONS.items()
    )
)

BASELINE_NULLS = union_all(
    *(
        f"""SELECT '{name}' AS column_name, count(*) AS n_missing, '{value}' AS default_value
        FROM people WHERE {MISSING_CONDITIONS[name]} HAVING count(*) > 0"""
        for name, value in _DEFAULTS.items()
    )
)

ROLLUP_COMPLETENESS = f"""
SELECT CASE grouping(department, city) WHEN 0 THEN 'city' WHEN 1 THEN 'department' ELSE 'all' END
           AS level,
       department, city, count(*) AS n_rows, sum({ROW_MISSING_COUNT})::BIGINT AS n_missing,
       count(*) FILTER ({ROW_MISSING_COUNT} = 0) AS n_complete,
       1 - n_missing / (5 * n_rows) AS completeness
FROM people GROUP BY ROLLUP (department, city) HAVING count(*) > 0
"""

DROP_NULLS = f"SELECT * FROM people WHERE NOT {MISSING_CONDITIONS['salary']}"

DROP_INCOMPLETE_ROWS = f"SELECT * FROM people WHERE NOT {_IS_INCOMPLETE}"

FILL_NULLS = (
    "SELECT * REPLACE (coalesce(department, 'Unassigned') AS department) FROM people"
)


def _impute_column(column: str, statistic: str) -> str:
    agg_expr = f"{statistic}({finite_or_null(column)})"
    return f"coalesce({nan_to_null(column)}, {agg_expr} OVER own, {agg_expr} OVER (), 0) AS {column}"


FILL_BY_DEPARTMENT = f"""
SELECT id, department, {_impute_column('age', 'median')}, {_impute_column('salary', 'median')},
       coalesce(
           city,
           (SELECT o.city FROM people o
            WHERE o.city IS NOT NULL AND o.department IS NOT DISTINCT FROM p.department
            GROUP BY o.city ORDER BY count(*) DESC, o.city LIMIT 1),
           (SELECT o.city FROM people o WHERE o.city IS NOT NULL
            GROUP BY o.city ORDER BY count(*) DESC, o.city LIMIT 1),
           'Unknown') AS city,
       {_impute_column('score', 'avg')}
FROM people p WINDOW own AS (PARTITION BY department)
"""


def _score_drop_strategy(strategy: str, is_dropped: str) -> str:
    resolved_ratios = ", ".join(
        f"count(*) FILTER ({is_missing} AND {is_dropped}) / nullif(count(*) FILTER ({is_missing}), 0)"
        for is_missing in MISSING_CONDITIONS.values()
    )
    return f"""
    SELECT '{strategy}' AS strategy, count(*) FILTER (NOT {is_dropped}) AS rows_kept,
           coalesce(sum({ROW_MISSING_COUNT}) FILTER (NOT {is_dropped}), 0)::BIGINT AS issues_remaining,
           round(coalesce(list_avg([{resolved_ratios}]), 1), 4) AS score
    FROM people"""


SCORE_NULL_DROPS = union_all(
    *(
        _score_drop_strategy(name, is_missing)
        for name, is_missing in MISSING_CONDITIONS.items()
    ),
    _score_drop_strategy("any", _IS_INCOMPLETE),
)

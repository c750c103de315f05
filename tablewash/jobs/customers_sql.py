"""DuckDB SQL for the jobs in ``customers``."""

from tablewash.functions.functions_sql import (
    is_age_outlier,
    is_balance_outlier,
    finite_or_null,
    convert_to_usd,
    nan_to_null,
    truncate_to_bigint,
)


def apply_latest_fix(
    column: str, fallback: str, new_value: str = nan_to_null("new_value")
) -> str:
    """Return SQL for ``column`` of customer ``c`` after its latest fix, or ``fallback`` if none."""
    matching_fixes = (
        f"FROM customer_fixes WHERE row_id = c.id AND column_name = '{column}'"
    )
    return f"""(CASE WHEN EXISTS (SELECT 1 {matching_fixes})
        THEN (SELECT {new_value} {matching_fixes} ORDER BY fix_id DESC LIMIT 1) ELSE {fallback} END)"""


FLAG_OUTLIERS = f"""
SELECT id, 'age' AS column_name, age AS value FROM shop_customers WHERE {is_age_outlier('age')}
UNION ALL
SELECT id, 'balance', balance FROM shop_customers WHERE {is_balance_outlier('balance')}
"""

FIX_OUTLIERS = f"""
SELECT * REPLACE ({apply_latest_fix('age', 'age')} AS age, {apply_latest_fix('balance', 'balance')} AS balance)
FROM shop_customers c
"""


def _is_out_of_range(value: str) -> str:
    return (
        f"if(column_name = 'age', {is_age_outlier(value)}, {is_balance_outlier(value)})"
    )


REPORT_FIX_OUTCOMES = f"""
WITH judged AS (
    SELECT f.*,
           CASE WHEN row_id IS NULL OR column_name IS NULL THEN 'incomplete'
                WHEN column_name NOT IN ('age', 'balance') THEN 'unknown_column'
                WHEN c.id IS NULL THEN 'unknown_row'
                WHEN lead(fix_id) OVER cell IS NOT NULL THEN 'superseded'
                ELSE 'applied' END AS status,
           CASE WHEN row_number() OVER cell > 1 THEN lag(new_value) OVER cell
                WHEN column_name = 'age' THEN c.age ELSE c.balance END AS previous
    FROM customer_fixes f LEFT JOIN shop_customers c ON c.id = row_id
    WINDOW cell AS (PARTITION BY row_id, column_name ORDER BY fix_id)
)
SELECT fix_id, status, CASE WHEN acts THEN {nan_to_null('previous')} END AS old_value,
       CASE WHEN acts THEN {_is_out_of_range('previous')} END AS was_outlier,
       CASE WHEN acts THEN {_is_out_of_range('new_value')} END AS is_outlier
FROM (SELECT *, status IN ('superseded', 'applied') AS acts FROM judged)
"""


def _replace_with_median(column: str, group_key: str) -> str:
    median = f"median(CASE WHEN NOT {column}_fixed THEN {finite_or_null(column)} END)"
    replacement = (
        f"coalesce({median} OVER (PARTITION BY {group_key}), {median} OVER ())"
    )
    return f"if({column}_fixed, {replacement}, {nan_to_null(column)}) AS {column}"


REPLACE_OUTLIERS_WITH_MEDIAN = f"""
SELECT id, {_replace_with_median('age', 'country')}, {_replace_with_median('balance', 'currency')},
       age_fixed, balance_fixed
FROM (SELECT *, {is_age_outlier('age')} AS age_fixed, {is_balance_outlier('balance')} AS balance_fixed
      FROM shop_customers)
"""

COMPARE_OUTLIERS_AFTER_CONVERSION = f"""
SELECT *, CASE WHEN usd_balance <= 9000 THEN 'cleared' WHEN balance <= 9000 THEN 'exposed'
               ELSE 'both' END AS effect
FROM (SELECT id, currency, balance, {convert_to_usd('balance', 'currency')} AS usd_balance
      FROM shop_customers)
WHERE {is_balance_outlier('balance')} OR {is_balance_outlier('usd_balance')}
"""

LOG_CUSTOMER_CHANGES = f"""
SELECT * FROM (
    SELECT id, 'age' AS column_name, {nan_to_null('age')} AS old_number,
           coalesce({truncate_to_bigint('age')}, 0)::DOUBLE AS new_number,
           NULL::VARCHAR AS old_text, NULL::VARCHAR AS new_text
    FROM shop_customers
    UNION ALL
    SELECT id, 'balance', {nan_to_null('balance')}, {convert_to_usd('balance', 'currency')}, NULL, NULL
    FROM shop_customers
    UNION ALL
    SELECT id, 'currency', NULL, NULL, currency, 'USD' FROM shop_customers
) WHERE old_number IS DISTINCT FROM new_number OR old_text IS DISTINCT FROM new_text
"""

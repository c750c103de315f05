"""DuckDB SQL for the jobs in ``profiles``."""

from tablewash.functions import functions_sql as sql
from tablewash.jobs.audits_sql import count_contact_defects
from tablewash.sources.catalog import SCHEMAS


def _profile_table_columns(table: str) -> str:
    selects = []
    for position, field in enumerate(SCHEMAS[table].split(", "), start=1):
        name, data_type = field.split()
        value = sql.nan_to_null(name) if data_type == "double" else name
        selects.append(
            f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS position,
                '{data_type}' AS data_type, count(*) AS n_rows,
                count(*) - count({value}) AS n_missing, count(DISTINCT {value}) AS n_distinct
            FROM {table}"""
        )
    return sql.union_all(*selects)


PROFILE_NULLS = (
    f"SELECT column_name, n_rows, n_missing FROM ({_profile_table_columns('people')})"
)

PROFILE_SCHEMA = f"""
SELECT * EXCLUDE (n_distinct)
FROM ({_profile_table_columns('shop_customers')} UNION ALL {_profile_table_columns('shop_orders')})
"""

PROFILE_COLUMNS = f"""
SELECT * EXCLUDE (table_name, position) FROM ({_profile_table_columns('contacts')})
WHERE column_name NOT IN ('id', 'received_at')
"""

PROFILE_FORMATS = f"""
SELECT *, exact_dups + bad_dates + bad_phones AS n_issues,
       {sql.quality_score('bad_dates', 'n_rows')} AS date_score,
       {sql.quality_score('bad_phones', 'n_rows')} AS phone_score
FROM ({count_contact_defects('SELECT * FROM contacts')})
"""

BASELINE_INTEGRITY = f"""
SELECT typeof(min(age)) <> 'BIGINT' AS age_wrong_type,
       (SELECT typeof(min(price)) <> 'DOUBLE' FROM shop_orders) AS price_wrong_type,
       count(*) FILTER ({sql.is_age_outlier('age')}) AS age_outliers,
       count(*) FILTER ({sql.is_balance_outlier('balance')}) AS balance_outliers,
       (SELECT count(*) FROM shop_orders WHERE {sql.is_unknown_customer('customer_id')}) AS orphans,
       count(*) FILTER (currency IS DISTINCT FROM 'USD') AS non_usd,
       age_outliers + balance_outliers + non_usd
           + (SELECT count(*) FROM shop_orders WHERE {sql.is_unknown_customer('customer_id')}) AS n_issues
FROM shop_customers
"""


def _format_number(column: str) -> str:
    return f"coalesce(replace({sql.nan_to_null(column)}::VARCHAR, 'inf', 'Infinity'), '') AS {column}"


PREVIEW_ROWS = f"""
SELECT id, coalesce(name, '') AS name, {_format_number('age')}, {_format_number('salary')},
       coalesce(department, '') AS department, coalesce(city, '') AS city, {_format_number('score')}
FROM people ORDER BY id LIMIT 5
"""

SAMPLE_VALUES = sql.union_all(
    *(
        f"""SELECT '{name}' AS column_name, {skip_nulls} AS skip_nulls,
            (row_number() OVER (ORDER BY id))::INT AS position, id, {name} AS value
        FROM contacts WHERE NOT ({skip_nulls} AND {name} IS NULL) ORDER BY id LIMIT {sample_size}"""
        for name in ("name", "email", "join_date", "phone")
        for skip_nulls, sample_size in (("true", 5), ("false", 8))
    )
)

_SHAPE_COLUMN_TABLES = {
    "join_date": "contacts",
    "phone": "contacts",
    "price": "shop_orders",
}

PROFILE_VALUE_SHAPES = sql.union_all(
    *(
        f"""SELECT '{name}' AS column_name,
            regexp_replace(translate({name}, '012345678', '999999999'), '[A-Za-z]+', 'a', 'g')
                AS shape,
            count(*) AS n_values, n_values / sum(n_values) OVER () AS share, min({name}) AS example
        FROM {table} WHERE {name} IS NOT NULL GROUP BY shape"""
        for name, table in _SHAPE_COLUMN_TABLES.items()
    )
)

INFER_COLUMN_TYPES = sql.union_all(
    *(
        f"""SELECT '{name}' AS column_name, count(cell) AS n_values, count(number) AS n_numeric,
            count(*) FILTER (number = floor(number)) AS n_whole,
            CASE WHEN n_values = 0 OR n_numeric < 0.8 * n_values THEN 'str'
                 WHEN n_whole >= 0.9 * n_numeric THEN 'int' ELSE 'float' END AS suggested_type,
            if(suggested_type = 'str', 0, n_values - n_numeric) AS n_lost
        FROM (SELECT DISTINCT update_id, {name} AS cell, {sql.parse_number(name)} AS number
              FROM customer_updates)"""
        for name in ("name", "age", "country", "currency", "balance")
    )
)

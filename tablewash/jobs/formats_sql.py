"""DuckDB SQL for the jobs in ``formats``."""

from tablewash.functions import functions_sql as sql

FIND_INVALID_DATES = (
    f"SELECT id, join_date FROM contacts WHERE {sql.is_malformed_date('join_date')}"
)

FIND_INVALID_PHONES = (
    f"SELECT id, phone FROM contacts WHERE {sql.is_invalid_phone('phone')}"
)

FIND_OFF_DOMAIN = (
    "SELECT id, currency FROM shop_customers WHERE currency IS DISTINCT FROM 'USD'"
)

NORMALIZE_DATES = f"""
SELECT id, coalesce(day::VARCHAR, raw) AS join_date, day IS NOT NULL AS parsed,
       coalesce(day <> try_strptime({sql.normalize_whitespace('raw')}, '%d/%m/%Y'), false) AS ambiguous
FROM (SELECT id, join_date AS raw, {sql.parse_date('join_date')} AS day FROM contacts)
"""

NORMALIZE_PHONES = f"""
SELECT id, right(digits, 10) AS phone, length(digits)::INT AS n_digits, n_digits >= 10 AS is_valid
FROM (SELECT id, {sql.extract_digits('phone')} AS digits FROM contacts)
"""

NORMALIZE_CASE = (
    f"SELECT id, {sql.upper('name')} AS name, lower(email) AS email FROM contacts"
)

PARSE_MONEY = f"""
SELECT DISTINCT order_id, price, {sql.extract_amount('price')} AS amount,
       {sql.strip_to_amount('price')} AS stripped, amount IS DISTINCT FROM stripped AS differs
FROM shop_orders
"""

CAST_COLUMNS = f"""
SELECT DISTINCT update_id, customer_id::VARCHAR AS customer_ref,
       coalesce({sql.truncate_to_bigint(sql.parse_number('age'))}, 0) AS age,
       {sql.parse_number('balance')} AS balance
FROM customer_updates
"""

CONVERT_KNOWN_CURRENCIES = f"""
SELECT id, if(converted, 'USD', currency) AS currency,
       if(converted, {sql.convert_to_usd('balance', 'currency')}, {sql.nan_to_null('balance')}) AS balance,
       converted
FROM (SELECT *, coalesce(currency IN ('USD', 'INR', 'EUR', 'GBP'), false) AS converted
      FROM shop_customers)
"""

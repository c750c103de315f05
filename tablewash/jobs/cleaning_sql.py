"""DuckDB SQL for the jobs in ``cleaning``."""

from tablewash.functions import functions_sql as sql
from tablewash.jobs.customers_sql import apply_latest_fix
from tablewash.jobs.dedup_sql import DEDUP_CASEFOLD

# The age of customer `c` cast to an integer, before and after applying manual fixes.
INTEGER_AGE = f"coalesce({sql.truncate_to_bigint('c.age')}, 0)"
FIXED_AGE = apply_latest_fix("age", INTEGER_AGE, sql.truncate_to_bigint("new_value"))

CLEAN_PEOPLE = f"""
SELECT id, name, coalesce({sql.nan_to_null('age')}, 0) AS age,
       coalesce({sql.nan_to_null('salary')}, 0) AS salary,
       coalesce(department, 'Unknown') AS department, coalesce(city, 'Unknown') AS city,
       coalesce({sql.nan_to_null('score')}, 0) AS score
FROM people
"""

CLEAN_CONTACTS = f"""
SELECT * REPLACE ({sql.to_iso_date('join_date')} AS join_date, {sql.normalize_phone('phone')} AS phone)
FROM ({DEDUP_CASEFOLD})
"""

FIXED_CUSTOMERS = f"""
SELECT * REPLACE ({FIXED_AGE} AS age, {apply_latest_fix('balance', 'balance')} AS balance)
FROM shop_customers c
"""

REPAIR_CUSTOMERS = f"""
SELECT * REPLACE ('USD' AS currency, {sql.convert_to_usd('balance', 'fixed.currency')} AS balance)
FROM ({FIXED_CUSTOMERS}) fixed
"""

REPAIR_ORDERS = f"""
SELECT order_id, customer_id, product, {sql.strip_to_amount('price')} AS price, quantity
FROM shop_orders WHERE NOT {sql.is_unknown_customer('customer_id')}
"""

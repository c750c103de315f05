"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from tablewash.functions import functions_sql as sql
from tablewash.jobs.customers_sql import apply_latest_fix
from tablewash.jobs.orders_sql import DISTINCT_ORDERS, IS_ORPHAN

STREAM_CLEAN_CONTACTS = f"""
SELECT id, email, {sql.to_iso_date('join_date')} AS join_date, {sql.normalize_phone('phone')} AS phone,
       count(*) OVER same_email AS n_seen, max(received_at) OVER same_email AS last_seen
FROM contacts WINDOW same_email AS (PARTITION BY lower(email))
QUALIFY row_number() OVER (PARTITION BY lower(email) ORDER BY received_at, id) = 1
"""

STREAM_APPLY_FIXES = f"""
SELECT id, {apply_latest_fix('age', sql.nan_to_null('age'))} AS age,
       {apply_latest_fix('balance', sql.nan_to_null('balance'))} AS balance,
       (SELECT max(fix_id) FROM customer_fixes
        WHERE row_id = c.id AND column_name IN ('age', 'balance')) AS last_fix_id
FROM shop_customers c
"""

STREAM_REPAIR_ORDERS = f"""
SELECT order_id, customer_id, product, {sql.strip_to_amount('price')} AS price, quantity, ordered_at
FROM {DISTINCT_ORDERS} WHERE NOT {IS_ORPHAN}
"""

STREAM_HOURLY_QUALITY = f"""
SELECT hour_start, count(*) AS n_rows, count(*) FILTER (orphan) AS n_orphans,
       count(*) FILTER (no_price) AS n_no_price, count(*) FILTER (bad_quantity) AS n_bad_quantity,
       avg((NOT (orphan OR no_price OR bad_quantity))::INT) AS score
FROM (SELECT date_trunc('hour', ordered_at) AS hour_start, {IS_ORPHAN} AS orphan,
             {sql.is_missing_amount('price')} AS no_price, coalesce(quantity, 0) < 1 AS bad_quantity
      FROM shop_orders WHERE ordered_at IS NOT NULL)
GROUP BY hour_start
"""

STREAM_RESOLVE_ORPHANS = f"""
SELECT order_id, customer_id,
       CASE WHEN first_update <= received_at THEN 'announced'
            WHEN first_update <= received_at + INTERVAL 48 HOURS THEN 'resolved'
            ELSE 'orphan' END AS status,
       CASE WHEN status <> 'orphan' THEN first_update END AS announced_at
FROM {DISTINCT_ORDERS}
LEFT JOIN (SELECT customer_id, min(received_at) AS first_update FROM customer_updates GROUP BY 1)
    USING (customer_id)
WHERE {IS_ORPHAN}
"""

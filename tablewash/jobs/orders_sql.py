"""DuckDB SQL for the jobs in ``orders``."""

from tablewash.functions.functions_sql import (
    extract_amount,
    is_missing_amount,
    is_unknown_customer,
    union_all,
)

IS_ORPHAN = is_unknown_customer("customer_id")
DISTINCT_ORDERS = "(SELECT DISTINCT * FROM shop_orders)"

FIND_ORPHANS = f"SELECT order_id, customer_id FROM shop_orders WHERE {IS_ORPHAN}"

REMOVE_ORPHANS = f"SELECT * FROM shop_orders WHERE NOT {IS_ORPHAN}"


def _foreign_key_report(table: str, column: str, parent: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count({column}) AS n_null, count({column}) - count(p.id) AS n_dangling,
           count(DISTINCT {column}) - count(DISTINCT p.id) AS n_missing_keys,
           (SELECT count(*) FROM {parent}) - count(DISTINCT p.id) AS n_unused_parents,
           coalesce(count(p.id) / nullif(count(*), 0), 1) AS valid_share
    FROM {table} LEFT JOIN {parent} p ON p.id = {column}"""


CHECK_ALL_REFERENCES = union_all(
    _foreign_key_report("shop_orders", "customer_id", "shop_customers"),
    _foreign_key_report("customer_updates", "customer_id", "shop_customers"),
    _foreign_key_report("customer_fixes", "row_id", "shop_customers"),
    _foreign_key_report("merge_requests", "keep_id", "contacts"),
    _foreign_key_report("merge_requests", "drop_id", "contacts"),
)

FLAG_BY_RULE = """
SELECT order_id, 'bad_quantity' AS rule_name FROM shop_orders WHERE quantity NOT BETWEEN 1 AND 99
UNION SELECT order_id, 'no_product' FROM shop_orders WHERE coalesce(product, '') = ''
UNION SELECT order_id, 'negative_sale' FROM shop_orders WHERE contains(price, '-') AND quantity > 0
"""

FLAG_PRICE_OUTLIERS = f"""
WITH amounts AS (
    SELECT order_id, product, {extract_amount('price', 'DECIMAL(30, 8)')} AS amount
    FROM {DISTINCT_ORDERS} WHERE amount IS NOT NULL
), quartiles AS (
    SELECT product, list(amount ORDER BY amount)[ceil(count(*) / 4)::INT] AS q1,
           list(amount ORDER BY amount)[ceil(3 * count(*) / 4)::INT] AS q3
    FROM amounts GROUP BY product
)
SELECT order_id, product, a.amount::DOUBLE AS amount, q.q1::DOUBLE AS q1, q.q3::DOUBLE AS q3
FROM amounts a JOIN quartiles q USING (product)
WHERE q.q1 < q.q3 AND a.amount NOT BETWEEN q.q1 - 3 * (q.q3 - q.q1) AND q.q3 + 3 * (q.q3 - q.q1)
"""

QUARANTINE_ORDERS = f"""
SELECT order_id, reasons = '' AS accepted, reasons FROM (
    SELECT order_id, concat_ws(',',
        CASE WHEN {IS_ORPHAN} THEN 'orphan' END,
        CASE WHEN product IS NULL THEN 'no_product' END,
        CASE WHEN {is_missing_amount('price')} THEN 'no_price' END,
        CASE WHEN coalesce(quantity, 0) < 1 THEN 'bad_quantity' END,
        CASE WHEN ordered_at IS NULL THEN 'no_time' END) AS reasons
    FROM {DISTINCT_ORDERS})
"""

RECONCILE_ORDER_TOTALS = f"""
SELECT country, fate, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
       coalesce(sum(value), 0) AS total_value
FROM (SELECT country, customer_id, {extract_amount('price')} * quantity AS value,
             CASE WHEN row_number() OVER (PARTITION BY order_id) > 1 THEN 'redelivered'
                  WHEN id IS NULL THEN 'orphan' WHEN value IS NULL THEN 'unvalued'
                  ELSE 'kept' END AS fate
      FROM shop_orders LEFT JOIN shop_customers ON id = customer_id)
GROUP BY country, fate
"""

ALERT_DAILY_DEFECTS = f"""
SELECT *, n_defective / n_orders AS defect_rate,
       sum(n_defective) OVER last_week / sum(n_orders) OVER last_week AS baseline_rate,
       coalesce(n_defective * sum(n_orders) OVER last_week
                > 2 * n_orders * sum(n_defective) OVER last_week, false) AS alert
FROM (SELECT ordered_at::DATE AS order_day, count(*) AS n_orders,
             count(*) FILTER ({IS_ORPHAN} OR {is_missing_amount('price')}) AS n_defective,
             count(*) FILTER (received_at > ordered_at + INTERVAL 24 HOURS) AS n_late
      FROM {DISTINCT_ORDERS} WHERE ordered_at IS NOT NULL GROUP BY 1)
WINDOW last_week AS (
    ORDER BY order_day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

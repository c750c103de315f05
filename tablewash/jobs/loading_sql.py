"""DuckDB SQL for the jobs in ``loading``."""

from tablewash.functions.functions_sql import (
    finite_or_null,
    parse_number,
    truncate_to_bigint,
)

UPSERT_CUSTOMERS = f"""
SELECT id, name, coalesce({truncate_to_bigint('age')}, 0) AS age, country, currency,
       {finite_or_null('balance')} AS balance, outcome
FROM (
    SELECT *, 'kept' AS outcome FROM shop_customers
    WHERE id NOT IN (SELECT customer_id FROM customer_updates)
    UNION ALL
    SELECT customer_id, name, {parse_number('age')}, country, currency, {parse_number('balance')},
           if(customer_id IN (SELECT id FROM shop_customers), 'updated', 'inserted')
    FROM customer_updates
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
)
"""

LOAD_CONTACTS_INCREMENTALLY = """
WITH offers AS (
    SELECT date_trunc('week', received_at)::DATE AS week_start, lower(email) AS email,
           min(id) AS id, count(*) AS n
    FROM contacts GROUP BY 1, 2
), judged AS (
    SELECT *, (SELECT min(e.id) FROM offers e
               WHERE e.email IS NOT DISTINCT FROM o.email AND e.week_start < o.week_start) AS held
    FROM offers o
)
SELECT week_start, sum(n)::BIGINT AS n_received, count(*) FILTER (held IS NULL) AS n_inserted,
       count(*) FILTER (id < held) AS n_replaced,
       n_received - n_inserted - n_replaced AS n_discarded,
       (sum(n_inserted) OVER (ORDER BY week_start))::BIGINT AS n_stored
FROM judged GROUP BY week_start
"""


def _forward_fill(column: str) -> str:
    return f"coalesce(last_value(u.{column} IGNORE NULLS) OVER so_far, c.{column}) AS {column}"


FILL_FROM_HISTORY = f"""
SELECT * EXCLUDE (n_sent), (list_count([name, country, currency]) - n_sent)::INT AS n_filled
FROM (SELECT update_id, customer_id, {_forward_fill('name')}, {_forward_fill('country')},
             {_forward_fill('currency')}, list_count([u.name, u.country, u.currency]) AS n_sent
      FROM (SELECT DISTINCT * FROM customer_updates) u
      LEFT JOIN shop_customers c ON id = customer_id
      WINDOW so_far AS (PARTITION BY customer_id ORDER BY changed_at, update_id))
"""

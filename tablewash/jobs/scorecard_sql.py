"""DuckDB SQL for the job in ``scorecard``."""

from tablewash.functions.functions_sql import union_all
from tablewash.jobs import cleaning_sql
from tablewash.jobs.audits_sql import AUDITS


def _scorecard_row(table: str, dataset: str, cleaning_query: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{dataset}' AS dataset,
           (SELECT count(*) FROM {table}) AS rows_in,
           (SELECT count(*) FROM ({cleaning_query})) AS rows_out,
           score, score >= 0.5 AS passed
    FROM ({AUDITS[dataset]}) ORDER BY step DESC LIMIT 1"""


CLEAN_ALL_DATASETS = union_all(
    _scorecard_row("people", "nulls", cleaning_sql.CLEAN_PEOPLE),
    _scorecard_row("contacts", "duplicates", cleaning_sql.CLEAN_CONTACTS),
    _scorecard_row("shop_customers", "integrity", cleaning_sql.REPAIR_CUSTOMERS),
    _scorecard_row("shop_orders", "integrity", cleaning_sql.REPAIR_ORDERS),
)

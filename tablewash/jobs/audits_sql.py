"""DuckDB reference queries for ``audits``. Each step's table and metrics are fully recomputed."""

from tablewash.functions import functions_sql as sql
from tablewash.jobs.cleaning_sql import (
    CLEAN_CONTACTS,
    FIXED_AGE,
    FIXED_CUSTOMERS,
    REPAIR_CUSTOMERS,
    REPAIR_ORDERS,
    INTEGER_AGE,
)
from tablewash.jobs.dedup_sql import DEDUP_CASEFOLD, DEDUP_EXACT, EXACT_DEDUP_KEY
from tablewash.jobs.gaps_sql import MISSING_CONDITIONS

_FILL_STEPS = sql.union_all(
    "SELECT 0 AS step, NULL::VARCHAR AS column_name, count(*) AS n_rows, 0 AS affected FROM people",
    *(
        f"SELECT {step}, '{column}', count(*), count(*) FILTER ({is_missing}) FROM people"
        for step, (column, is_missing) in enumerate(MISSING_CONDITIONS.items(), start=1)
    ),
)

AUDIT_PEOPLE_CLEANING = f"""
SELECT *, (sum(affected) OVER () - sum(affected) OVER so_far)::BIGINT AS issues_remaining,
       round(coalesce(sum(sign(affected)) OVER so_far
                      / nullif(sum(sign(affected)) OVER (), 0), 1), 4) AS score
FROM ({_FILL_STEPS}) WINDOW so_far AS (ORDER BY step)
"""


def count_contact_defects(contacts_query: str) -> str:
    return f"""
    SELECT count(*) AS n_rows, count(*) - count(DISTINCT row({EXACT_DEDUP_KEY})) AS exact_dups,
           count(*) - count(DISTINCT [lower(email)]) AS near_dups,
           count(*) FILTER ({sql.is_malformed_date('join_date')}) AS bad_dates,
           count(*) FILTER ({sql.is_invalid_phone('phone')}) AS bad_phones
    FROM ({contacts_query})"""


def _contact_step_query(
    step: int, contacts_query: str, is_updated: str = "false"
) -> str:
    updated_count = f"(SELECT count(*) FROM ({DEDUP_CASEFOLD}) WHERE {is_updated})"
    return f"SELECT {step} AS step, {updated_count} AS rewritten, * FROM ({count_contact_defects(contacts_query)})"


_CONTACT_STEPS = sql.union_all(
    _contact_step_query(0, "SELECT * FROM contacts"),
    _contact_step_query(1, DEDUP_EXACT),
    _contact_step_query(2, DEDUP_CASEFOLD),
    _contact_step_query(
        3,
        f"SELECT * REPLACE ({sql.to_iso_date('join_date')} AS join_date) FROM ({DEDUP_CASEFOLD})",
        f"join_date <> {sql.to_iso_date('join_date')}",
    ),
    _contact_step_query(
        4, CLEAN_CONTACTS, f"phone IS DISTINCT FROM {sql.normalize_phone('phone')}"
    ),
)

_CONTACT_AUDIT = f"""
SELECT step, n_rows, rewritten + coalesce(lag(n_rows) OVER steps - n_rows, 0) AS affected,
       exact_dups, near_dups, bad_dates, bad_phones,
       exact_dups + bad_dates + bad_phones AS issues_remaining,
       {sql.quality_score('exact_dups + near_dups', 'first(exact_dups + near_dups) OVER steps')}
           AS uniqueness_score,
       {sql.quality_score('bad_dates', 'n_rows')} AS date_score,
       {sql.quality_score('bad_phones', 'n_rows')} AS phone_score,
       round(0.4 * uniqueness_score + 0.3 * date_score + 0.3 * phone_score, 4) AS score
FROM ({_CONTACT_STEPS}) WINDOW steps AS (ORDER BY step)
"""

AUDIT_CONTACT_CLEANING = f"""
SELECT * EXCLUDE (uniqueness_score, date_score, phone_score) FROM ({_CONTACT_AUDIT})
"""


def _integrity_step_query(step: int, customers_query: str, orders_query: str) -> str:
    return f"""
    SELECT {step} AS step, (SELECT count(*) FROM ({orders_query})) AS n_orders,
           (SELECT count(*) FROM ({orders_query}) WHERE {sql.is_unknown_customer('customer_id')}) AS orphans,
           count(*) FILTER ({sql.is_age_outlier('age')}) + count(*) FILTER ({sql.is_balance_outlier('balance')})
               AS outliers,
           count(*) FILTER (currency IS DISTINCT FROM 'USD') AS non_usd, count(*) AS n_customers
    FROM ({customers_query})"""


_RAW_ORDERS = "SELECT * FROM shop_orders"
_CUSTOMERS_WITH_INTEGER_AGES = (
    f"SELECT * REPLACE ({INTEGER_AGE} AS age) FROM shop_customers c"
)
_CUSTOMERS_WITH_FIXED_AGES = (
    f"SELECT * REPLACE ({FIXED_AGE} AS age) FROM shop_customers c"
)
_INTEGRITY_STEPS = sql.union_all(
    _integrity_step_query(0, "SELECT * FROM shop_customers", _RAW_ORDERS),
    _integrity_step_query(1, _CUSTOMERS_WITH_INTEGER_AGES, _RAW_ORDERS),
    _integrity_step_query(2, _CUSTOMERS_WITH_INTEGER_AGES, _RAW_ORDERS),
    _integrity_step_query(3, _CUSTOMERS_WITH_INTEGER_AGES, REPAIR_ORDERS),
    _integrity_step_query(4, _CUSTOMERS_WITH_FIXED_AGES, REPAIR_ORDERS),
    _integrity_step_query(5, FIXED_CUSTOMERS, REPAIR_ORDERS),
    _integrity_step_query(6, REPAIR_CUSTOMERS, REPAIR_ORDERS),
)

AUDIT_INTEGRITY_REPAIR = f"""
SELECT step, n_orders, orphans, outliers, non_usd, orphans + outliers + non_usd AS issues_remaining,
       least(step / 2, 1) AS type_score,
       {sql.quality_score('orphans', 'first(orphans) OVER steps')} AS reference_score,
       {sql.quality_score('outliers', 'first(outliers) OVER steps')} AS outlier_score,
       {sql.quality_score('non_usd', 'n_customers')} AS currency_score,
       round((type_score + reference_score + outlier_score + currency_score) / 4, 4) AS score
FROM ({_INTEGRITY_STEPS}) WINDOW steps AS (ORDER BY step)
"""

AUDITS = {
    "nulls": AUDIT_PEOPLE_CLEANING,
    "duplicates": _CONTACT_AUDIT,
    "integrity": AUDIT_INTEGRITY_REPAIR,
}

COUNT_ISSUES = sql.union_all(
    *(
        f"SELECT '{name}' AS dataset, issues_remaining AS n_issues FROM ({audit_query}) WHERE step = 0"
        for name, audit_query in AUDITS.items()
    )
)


def _compare_scores(audit_query: str) -> str:
    return f"""
    SELECT if(step = 0, 'before', 'after') AS stage, issues_remaining, COLUMNS('score$')
    FROM ({audit_query}) QUALIFY step IN (0, max(step) OVER ())"""


SCORE_COMPLETENESS = _compare_scores(AUDITS["nulls"])
SCORE_STANDARDIZATION = _compare_scores(AUDITS["duplicates"])
SCORE_INTEGRITY = _compare_scores(AUDITS["integrity"])

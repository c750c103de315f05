"""DuckDB SQL for the jobs in ``injection``."""

from tablewash.functions.functions_sql import (
    finite_or_null,
    parse_date,
    union_all,
    upper,
)


def _pmod(key: str, modulus: int) -> str:
    return f"(({key} % {modulus} + {modulus}) % {modulus})"


INJECT_NULLS = """
SELECT o_orderkey,
       CASE WHEN o_orderkey % 5 <> 0 THEN o_custkey END AS o_custkey,
       CASE WHEN o_orderkey % 4 <> 0 THEN o_orderstatus END AS o_orderstatus,
       CASE WHEN o_orderkey % 6 <> 0 THEN o_totalprice END AS o_totalprice,
       CASE WHEN o_orderkey % 7 <> 0 THEN o_orderdate END AS o_orderdate,
       CASE WHEN o_orderkey % 8 <> 0 THEN o_orderpriority END AS o_orderpriority
FROM orders
"""

INJECT_DUPLICATES = f"""
SELECT c_custkey + copy_no * (SELECT max(c_custkey) - min(c_custkey) + 1 FROM customer)
           AS c_custkey,
       if(turn = 1 AND copy_no = 1, {upper('c_name')}, c_name) AS c_name,
       c_nationkey, c_acctbal, c_mktsegment, copy_no
FROM (SELECT *, {_pmod('c_custkey', 20)} AS turn,
             unnest(CASE turn WHEN 0 THEN [0, 1, 2] WHEN 1 THEN [0, 1] ELSE [0] END) AS copy_no
      FROM customer)
"""

_NOISY_DATE_FORMATS = [
    "%Y-%m-%d",
    "%d-%m-%Y",
    "%d/%m/%Y",
    "%b %-d %Y",
    "%B %-d %Y",
    "%Y%m%d",
    "%Y/%m/%d",
]
_FORMATTED_DATES = ", ".join(
    f"strftime(o_orderdate, '{fmt}')" for fmt in _NOISY_DATE_FORMATS
)

INJECT_FORMAT_NOISE = f"""
SELECT o_orderkey, [{_FORMATTED_DATES}][{_pmod('o_orderkey', 7)} + 1] AS date_text,
       ['$', '', 'Rs.', '€'][{_pmod('o_orderkey', 4)} + 1]
           || {finite_or_null('o_totalprice')}::VARCHAR::DECIMAL(38, 2) AS price_text
FROM orders
"""

INJECT_VIOLATIONS = f"""
SELECT o_orderkey,
       CASE WHEN o_orderkey % 101 = 0 THEN NULL
            WHEN o_orderkey % 25 = 0 THEN (SELECT coalesce(max(c_custkey), 0) FROM customer) + 1
                 + {_pmod('o_orderkey', 1000)}
            ELSE o_custkey END AS o_custkey,
       o_totalprice * CASE {_pmod('o_orderkey', 50)} WHEN 1 THEN 1000 WHEN 3 THEN -1 ELSE 1 END
           AS o_totalprice,
       ['USD', 'INR', 'EUR', 'GBP'][{_pmod('o_orderkey', 4)} + 1] AS currency
FROM orders
"""

_RECOVERY_DATE_FORMATS = [
    "%Y-%m-%d",
    "%d-%m-%Y",
    "%m/%d/%Y",
    "%d/%m/%Y",
    "%b %-d %Y",
    "%-d %B %Y",
    "%Y%m%d",
    "%Y/%m/%d",
]

MEASURE_DATE_RECOVERY = union_all(
    *(
        f"""SELECT {format_index} AS spelling, count(day) AS n_values,
            count(*) FILTER (back = day) AS n_recovered, count(*) FILTER (back <> day) AS n_misread,
            count(day) - count(back) AS n_unread
        FROM (SELECT day, {parse_date('written')} AS back
              FROM (SELECT o_orderdate::DATE AS day, strftime(day, '{fmt}') AS written
                    FROM orders))"""
        for format_index, fmt in enumerate(_RECOVERY_DATE_FORMATS, start=1)
    )
)

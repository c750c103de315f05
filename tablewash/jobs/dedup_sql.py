"""DuckDB SQL for the jobs in ``dedup``."""

from tablewash.functions.functions_sql import normalize_phone, to_iso_date, nan_to_null

EXACT_DEDUP_KEY = f"name, email, join_date, phone, {nan_to_null('score')}"

_CONTACTS = "SELECT id, name, email, join_date, phone, score FROM contacts"

DEDUP_EXACT = f"{_CONTACTS} QUALIFY id = min(id) OVER (PARTITION BY {EXACT_DEDUP_KEY})"

DEDUP_CASEFOLD = f"{_CONTACTS} QUALIFY id = min(id) OVER (PARTITION BY lower(email))"

DEDUP_CASEFOLD_KEEP_NULLS = f"{DEDUP_CASEFOLD} OR email IS NULL"

MARK_DUPLICATES = f"""
SELECT id, id > min(id) OVER (PARTITION BY {EXACT_DEDUP_KEY}) AS is_exact_duplicate,
       id > min(id) OVER same_email AS is_near_duplicate, min(id) OVER same_email AS first_id
FROM contacts WINDOW same_email AS (PARTITION BY lower(email))
"""

NORMALIZE_THEN_DEDUP = f"""
SELECT min(id) AS id, name, email, join_date, phone, score, count(*) AS n_merged
FROM (SELECT id, name, lower(email) AS email, {to_iso_date('join_date')} AS join_date,
             {normalize_phone('phone')} AS phone, {nan_to_null('score')} AS score FROM contacts)
GROUP BY name, email, join_date, phone, score
"""


def _first_non_null(column: str) -> str:
    return f"first({column} ORDER BY id) FILTER ({column} IS NOT NULL) AS {column}"


BUILD_GOLDEN_CONTACTS = f"""
SELECT min(id) AS id, {_first_non_null('name')}, email, {_first_non_null('join_date')},
       {_first_non_null('phone')}, {_first_non_null('score')}, count(*) AS n_rows,
       (count(DISTINCT name) > 1)::INT + (count(DISTINCT join_date) > 1)::INT
           + (count(DISTINCT phone) > 1)::INT + (count(DISTINCT score) > 1)::INT AS n_conflicts
FROM (SELECT * REPLACE (lower(email) AS email, {nan_to_null('score')} AS score) FROM contacts)
GROUP BY email, CASE WHEN contains(email, '@') THEN NULL ELSE id END
"""

FIND_DUPLICATE_KEYS = f"""
SELECT l_orderkey, l_linenumber, count(*) AS n_rows, count(DISTINCT item) AS n_versions
FROM (SELECT * REPLACE ({nan_to_null('l_quantity')} AS l_quantity, {nan_to_null('l_tax')} AS l_tax,
                        {nan_to_null('l_extendedprice')} AS l_extendedprice,
                        {nan_to_null('l_discount')} AS l_discount) FROM lineitem) item
GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1
"""

FIND_SIMILAR_EMAILS = """
WITH emails AS (
    SELECT lower(email) AS email, min(id) AS id FROM contacts WHERE contains(email, '@') GROUP BY 1
), shortened AS (
    SELECT id, email, p, substr(email, 1, p) || substr(email, p + 2) AS rest
    FROM (SELECT *, unnest(range(length(email))) AS p FROM emails)
), pairs AS (
    SELECT a.id AS a, b.id AS b FROM shortened a JOIN shortened b USING (p, rest) WHERE a.id < b.id
    UNION
    SELECT least(a.id, b.id), greatest(a.id, b.id)
    FROM shortened a JOIN emails b ON a.rest = b.email
)
SELECT a AS keep_id, b AS drop_id, k.email AS keep_email, d.email AS drop_email
FROM pairs JOIN emails k ON k.id = a JOIN emails d ON d.id = b
"""

CLUSTER_CONTACTS = f"""
WITH RECURSIVE holdings AS (
    SELECT id, lower(email) AS value FROM contacts WHERE contains(email, '@')
    UNION ALL
    SELECT id, bare FROM (SELECT id, {normalize_phone('phone')} AS bare FROM contacts)
    WHERE length(bare) = 10 AND bare <> repeat(bare[1], 10)
), bridges AS (
    SELECT DISTINCT a.value, b.value AS other FROM holdings a JOIN holdings b USING (id)
), labels(value, lowest) USING KEY (value) AS (
    SELECT value, min(id) FROM holdings GROUP BY value
    UNION ALL
    SELECT b.other, min(changed.lowest)
    FROM labels changed JOIN bridges b USING (value)
    JOIN recurring.labels known ON known.value = b.other
    WHERE changed.lowest < known.lowest GROUP BY b.other
)
SELECT id, coalesce(min(lowest), id) AS cluster_id,
       count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM contacts LEFT JOIN holdings USING (id) LEFT JOIN labels USING (value) GROUP BY id
"""

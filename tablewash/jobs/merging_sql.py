"""DuckDB SQL for the jobs in ``merging`` that do not require sequential request processing."""

_VALID_MERGE_REQUESTS = """
SELECT * FROM merge_requests WHERE keep_id <> drop_id
AND keep_id IN (SELECT id FROM contacts) AND drop_id IN (SELECT id FROM contacts)
"""

MERGE_ROWS = f"""
WITH usable AS ({_VALID_MERGE_REQUESTS})
SELECT id, name, email, join_date, phone, score FROM contacts
WHERE id NOT IN (SELECT drop_id FROM usable WHERE keep_id NOT IN (SELECT drop_id FROM usable))
"""

RESOLVE_MERGE_CHAINS = f"""
WITH RECURSIVE pointers AS (
    SELECT drop_id AS id, arg_min(keep_id, request_id) AS parent FROM ({_VALID_MERGE_REQUESTS}) GROUP BY drop_id
), reached(id, node) AS (
    SELECT id, parent FROM pointers
    UNION
    SELECT r.id, p.parent FROM reached r JOIN pointers p ON p.id = r.node
), kept AS (
    SELECT * FROM pointers
    WHERE id NOT IN (SELECT id FROM reached GROUP BY id HAVING min(node) = id)
), walks(id, node, hops) AS (
    SELECT id, parent, 1::BIGINT FROM kept
    UNION ALL
    SELECT w.id, k.parent, hops + 1 FROM walks w JOIN kept k ON k.id = w.node
)
SELECT id, arg_max(node, hops) AS survivor_id, max(hops) AS hops FROM walks GROUP BY id
"""

REDIRECT_MERGED_CONTACTS = f"""
WITH survivors AS ({RESOLVE_MERGE_CHAINS})
SELECT pair_id, coalesce(l.survivor_id, p.left_id) AS left_id,
    coalesce(r.survivor_id, p.right_id) AS right_id, same_person,
    l.id IS NOT NULL OR r.id IS NOT NULL AS redirected,
    coalesce(l.survivor_id, p.left_id) = coalesce(r.survivor_id, p.right_id) AS collapsed
FROM pair_reviews p
LEFT JOIN survivors l ON l.id = p.left_id LEFT JOIN survivors r ON r.id = p.right_id
"""

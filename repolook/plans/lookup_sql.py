"""Reference SQL (DuckDB dialect) for the deterministic lookup plans."""

from repolook.plans.broker_sql import LINES
from repolook.plans.catalog_sql import CLEANED

# The request lines' CTEs and the catalog's, in one WITH list.
_BOTH = LINES + "," + CLEANED.strip()[len("WITH"):] + """,
forms AS (SELECT rpad(key, 20, ' ') AS form, count(*) AS n_candidates, min(class_id) AS class_id
          FROM catalog GROUP BY 1),
matched AS (SELECT q.msg_id, q.client_id, q.text, q.day, f.class_id, coalesce(f.n_candidates, 0) AS n_candidates
            FROM req q LEFT JOIN forms f ON f.form = rpad(lower(q.text), 20, ' '))
"""

LOOKUP_EXACT_MATCH = _BOTH + "SELECT msg_id, client_id, text, class_id, n_candidates FROM matched"

RENDER_REPLY_LINES = _BOTH + """
SELECT m.msg_id,
       'S---' || m.client_id || '--Name: ' || c.name || '   DESCRIPTION: ' || c.description || '   Link: ' || c.url
         AS reply_line,
       'Name: ' || c.name || '   DESCRIPTION:' || c.description || '   LINK:' || c.url AS result_line
FROM matched m JOIN catalog c ON c.class_id = m.class_id"""


CATALOG_GAP_REPORT = _BOTH + """,
asked AS (SELECT lower(trim(regexp_replace(replace(regexp_replace(text, '[^ -~]', '', 'g'), ',', ''), ' +', ' ', 'g'))) AS name,
                 broker_id, client_id, recv_at FROM req)
SELECT name, count(*) AS n_requests, count(DISTINCT (broker_id, client_id)) AS n_clients, min(recv_at) AS first_recv_at,
       max(recv_at) AS last_recv_at
FROM asked WHERE name <> '' AND name NOT IN (SELECT key FROM catalog) GROUP BY name"""

MISSPELT_REQUEST_NAMES = "WITH gaps AS (" + CATALOG_GAP_REPORT + ")," + CLEANED.strip()[len("WITH"):] + """,
near AS (SELECT g.name, k.key, levenshtein(g.name, k.key) AS distance
         FROM gaps g JOIN (SELECT DISTINCT key FROM catalog WHERE key <> '') k
           ON abs(length(g.name) - length(k.key)) <= 2 AND levenshtein(g.name, k.key) <= 2),
best AS (SELECT name, min(distance) AS distance FROM near GROUP BY 1)
SELECT g.name, g.n_requests, b.distance, min(n.key) AS key, count(n.key) AS n_keys
FROM gaps g LEFT JOIN best b USING (name) LEFT JOIN near n ON n.name = b.name AND n.distance = b.distance
GROUP BY 1, 2, 3"""

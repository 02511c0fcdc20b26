"""Reference SQL (DuckDB dialect) for the catalog plans."""

# The cleaner on one cell: 'nan' for null, printable ASCII only, no commas, single spaces, trimmed.
CLEANED = """
WITH cleaned AS (
  SELECT row_id,
         trim(regexp_replace(replace(regexp_replace(coalesce(name, 'nan'), '[^ -~]', '', 'g'), ',', ''), ' +', ' ', 'g'))
           AS name,
         trim(regexp_replace(replace(regexp_replace(coalesce(description, 'nan'), '[^ -~]', '', 'g'), ',', ''), ' +', ' ', 'g'))
           AS description,
         trim(regexp_replace(replace(regexp_replace(coalesce(url, 'nan'), '[^ -~]', '', 'g'), ',', ''), ' +', ' ', 'g'))
           AS url
  FROM repo_listing),
catalog AS (
  SELECT CAST(row_number() OVER (ORDER BY row_id) - 1 AS INTEGER) AS class_id, row_id, lower(name) AS key,
         name, description, url
  FROM cleaned)
"""

CLEAN_CATALOG = CLEANED + "SELECT row_id, name, description, url FROM cleaned"

CLEAN_CATALOG_FIRST_N = CLEANED + "SELECT row_id, name, description, url FROM cleaned ORDER BY row_id LIMIT 1000"

BUILD_CATALOG = CLEANED + "SELECT class_id, row_id, key, name, description, url FROM catalog"

EXPORT_CATALOG_CSV = CLEANED + """
SELECT 0 AS line_no, 'name,description,url' AS line
UNION ALL
SELECT row_number() OVER (ORDER BY row_id),
       concat_ws(',',
         CASE WHEN contains(name, '"') THEN '"' || replace(name, '"', '""') || '"' ELSE name END,
         CASE WHEN contains(description, '"') THEN '"' || replace(description, '"', '""') || '"' ELSE description END,
         CASE WHEN contains(url, '"') THEN '"' || replace(url, '"', '""') || '"' ELSE url END)
FROM cleaned"""

TEXT_ROWS = """
WITH t AS (
  SELECT line_no, string_split(line, ',') AS f FROM catalog_lines
  WHERE line_no <> (SELECT min(line_no) FROM catalog_lines) AND length(line) > 0),
rows AS (SELECT line_no, coalesce(f[1], '') AS name, coalesce(f[2], '') AS description, coalesce(f[3], '') AS url
         FROM t)
"""

READ_CATALOG_TEXT = TEXT_ROWS + "SELECT * FROM rows"

BUILD_CATALOG_FROM_TEXT = TEXT_ROWS + """
SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS INTEGER) AS class_id, line_no, lower(name) AS key,
       name, description, url FROM rows"""

CATALOG_QUALITY_REPORT = CLEANED + """,
j AS (SELECT r.name AS rn, r.description AS rd, r.url AS ru, c.name AS cn, c.description AS cd, c.url AS cu
      FROM repo_listing r JOIN cleaned c USING (row_id))
SELECT 'name' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE rn IS NULL) AS n_null,
       count(*) FILTER (WHERE rn IS NOT NULL AND cn <> rn) AS n_changed, count(*) FILTER (WHERE cn = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(rn, '[^ -~]')) AS n_non_ascii FROM j
UNION ALL
SELECT 'description', count(*), count(*) FILTER (WHERE rd IS NULL), count(*) FILTER (WHERE rd IS NOT NULL AND cd <> rd),
       count(*) FILTER (WHERE cd = ''), count(*) FILTER (WHERE regexp_matches(rd, '[^ -~]')) FROM j
UNION ALL
SELECT 'url', count(*), count(*) FILTER (WHERE ru IS NULL), count(*) FILTER (WHERE ru IS NOT NULL AND cu <> ru),
       count(*) FILTER (WHERE cu = ''), count(*) FILTER (WHERE regexp_matches(ru, '[^ -~]')) FROM j"""

CATALOG_KEY_COLLISIONS = CLEANED + """
SELECT rpad(key, 20, ' ') AS prefix, count(*) AS n_classes, count(DISTINCT key) AS n_keys,
       list_sort(list(class_id)) AS class_ids
FROM catalog GROUP BY 1 HAVING count(*) >= 2"""

CATALOG_DUPLICATE_RECORDS = """
SELECT min(row_id) AS first_row_id, count(*) AS n_rows, list_sort(list(row_id)) AS row_ids
FROM repo_listing GROUP BY name, description, url, language, stars, updated HAVING count(*) >= 2"""

ENCODE_CATALOG_CODES = CLEANED + """
SELECT class_id, list_transform(range(1, 21), lambda i: CAST(unicode(substr(rpad(key, 20, ' '), i, 1)) AS INTEGER))
         AS codes
FROM catalog"""

ENCODE_CATALOG_BITS = CLEANED + """
SELECT class_id,
       flatten(list_transform(range(1, 21), lambda i:
         list_transform(range(6, -1, -1), lambda k:
           CASE WHEN (least(unicode(substr(rpad(key, 20, ' '), i, 1)), 127) >> k) & 1 = 1 THEN 1.0 ELSE -1.0 END)))
         AS bits
FROM catalog"""


REFRESH_CATALOG = CLEANED + "," + TEXT_ROWS.strip()[len("WITH"):] + """,
served AS (SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS INTEGER) AS class_id, lower(name) AS key, name, description, url
           FROM rows),
first AS (SELECT DISTINCT ON (key) * FROM catalog ORDER BY key, class_id)
SELECT s.class_id, s.key, coalesce(f.name, s.name) AS name, coalesce(f.description, s.description) AS description,
       coalesce(f.url, s.url) AS url,
       CASE WHEN f.key IS NULL THEN 'removed'
            WHEN f.name = s.name AND f.description = s.description AND f.url = s.url THEN 'kept' ELSE 'changed' END AS status
FROM served s LEFT JOIN first f ON f.key = s.key
UNION ALL
SELECT CAST(coalesce((SELECT max(class_id) FROM served), -1) + row_number() OVER (ORDER BY class_id) AS INTEGER),
       key, name, description, url, 'added'
FROM first WHERE key NOT IN (SELECT key FROM served)"""

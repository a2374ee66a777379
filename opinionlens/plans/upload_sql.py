"""Reference SQL (DuckDB dialect) for the upload jobs that SQL can state."""

from __future__ import annotations

_FORMAT = """
CASE WHEN NOT contains(file_name, '.') THEN 'unsupported'
     WHEN lower(split_part(file_name, '.', -1)) IN ('txt', 'text') THEN 'txt'
     WHEN lower(split_part(file_name, '.', -1)) = 'csv' THEN 'csv'
     WHEN lower(split_part(file_name, '.', -1)) = 'json' THEN 'json'
     ELSE 'unsupported' END"""

UPLOAD_FORMAT_ROUTING = f"""
SELECT upload_id, file_name, {_FORMAT} AS format FROM uploads"""

UPLOAD_TEXT_LINES = f"""
WITH txt AS (
  SELECT upload_id,
         CASE WHEN content = '' THEN []
              ELSE string_split_regex(regexp_replace(content, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n')
         END AS l
  FROM uploads WHERE {_FORMAT} = 'txt')
SELECT upload_id, unnest(generate_series(1, len(l)))::BIGINT AS line_no, unnest(l) AS value FROM txt"""

UPLOAD_DUPLICATES = """
SELECT arg_min(upload_id, (uploaded_at, upload_id)) AS first_upload_id, count(*) AS copies,
       list_sort(list(DISTINCT file_name)) AS file_names
FROM uploads GROUP BY content HAVING count(*) >= 2"""

WITH a AS (
  SELECT regexp_extract(object_key, '[^/]*$') AS file_name, min(object_key) AS object_key FROM raw_objects GROUP BY 1
)
SELECT coalesce(a.file_name, l.file_name) AS file_name, a.file_name IS NOT NULL AS in_archive,
       l.file_name IS NOT NULL AS in_ledger, a.object_key, timezone('UTC', l.meta_created_at) AS meta_created_at
FROM a FULL OUTER JOIN ingestion_log l ON a.file_name = l.file_name
WHERE a.file_name IS NULL OR l.file_name IS NULL

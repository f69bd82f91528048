SELECT file_name, file_digest, timezone('UTC', meta_created_at) AS meta_created_at
FROM ingestion_log WHERE timezone('UTC', meta_created_at) >= TIMESTAMP '2026-03-01 00:00:00'

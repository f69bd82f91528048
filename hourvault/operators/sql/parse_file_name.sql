WITH p AS (
  SELECT file_name, regexp_extract(file_name, '^openmeteo-16day-hourly-forecast_(.+)_([0-9]{12})\.json$', 1) AS loc,
         try_strptime(regexp_extract(file_name, '^openmeteo-16day-hourly-forecast_(.+)_([0-9]{12})\.json$', 2), '%Y%m%d%H%M') AS ts
  FROM ingestion_log
)
SELECT file_name, CASE WHEN ts IS NOT NULL THEN loc END AS location_name, ts AS capture_datetime_utc FROM p

WITH p AS (
  SELECT file_name, regexp_extract(file_name, '^openmeteo-16day-hourly-forecast_(.+)_([0-9]{12})\.json$', 1) AS loc,
         try_strptime(regexp_extract(file_name, '^openmeteo-16day-hourly-forecast_(.+)_([0-9]{12})\.json$', 2), '%Y%m%d%H%M') AS ts
  FROM ingestion_log
)
SELECT file_name, 'forecast_raw/location_name=' || loc || '/capture_year=' || strftime(ts, '%Y') || '/capture_month=' ||
       strftime(ts, '%m') || '/capture_day=' || strftime(ts, '%d') || '/capture_hour=' || strftime(ts, '%H') ||
       '/capture_minute=' || strftime(ts, '%M') || '/' || file_name AS object_key
FROM p WHERE ts IS NOT NULL

WITH f AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, timezone('UTC', run_at) AS run_at, location_name, attempt,
         timezone('UTC', requested_at) AS requested_at, http_status, error, payload
  FROM forecast_fetches ORDER BY fetch_id
), a AS (
  SELECT *, http_status = 200 AND coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS ok FROM f
)
SELECT fetch_id, 'openmeteo-16day-hourly-forecast_' || location_name || '_' || strftime(requested_at, '%Y%m%d%H%M') || '.json' AS file_name,
       date_trunc('minute', requested_at) AS capture_datetime_utc
FROM a

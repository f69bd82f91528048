WITH f AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, timezone('UTC', run_at) AS run_at, location_name, attempt,
         timezone('UTC', requested_at) AS requested_at, http_status, error, payload
  FROM forecast_fetches ORDER BY fetch_id
), a AS (
  SELECT *, http_status = 200 AND coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS ok FROM f
)
SELECT run_at, location_name, CAST(count(*) AS INTEGER) AS attempts, bool_or(coalesce(ok, false)) AS succeeded,
       CAST(count(*) FILTER (WHERE ok) AS INTEGER) AS successes,
       arg_max(coalesce(error, 'invalid JSON body'), (requested_at, fetch_id)) FILTER (WHERE NOT coalesce(ok, false)) AS last_error
FROM a GROUP BY run_at, location_name

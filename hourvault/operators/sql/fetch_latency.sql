WITH f AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, timezone('UTC', run_at) AS run_at, location_name, attempt,
         timezone('UTC', requested_at) AS requested_at, http_status, error, payload
  FROM forecast_fetches ORDER BY fetch_id
), a AS (
  SELECT *, http_status = 200 AND coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS ok FROM f
), r AS (
  SELECT run_at, location_name, count(*) AS attempts, min(requested_at) FILTER (WHERE ok) AS first_success
  FROM a GROUP BY run_at, location_name
)
SELECT location_name, count(*) AS runs, count(first_success) AS succeeded_runs,
       count(*) FILTER (WHERE attempts > 1) AS retried_runs,
       avg(epoch_us(first_success - run_at) / 1e6) AS mean_seconds_to_success,
       max(epoch_us(first_success - run_at) / 1e6) AS max_seconds_to_success
FROM r GROUP BY location_name

WITH f AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, timezone('UTC', run_at) AS run_at, location_name, attempt,
         timezone('UTC', requested_at) AS requested_at, http_status, error, payload
  FROM forecast_fetches ORDER BY fetch_id
), a AS (
  SELECT *, http_status = 200 AND coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS ok FROM f
), k AS (
  SELECT *, CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status <> 200 THEN 'http_error'
                 WHEN NOT coalesce(ok, false) THEN 'bad_body' END AS kind FROM a
), lost AS (
  SELECT location_name, arg_max(kind, (requested_at, fetch_id)) AS kind FROM k
  GROUP BY run_at, location_name HAVING NOT bool_or(coalesce(ok, false))
)
SELECT k.location_name, k.kind, count(*) AS attempts,
       coalesce((SELECT count(*) FROM lost WHERE lost.location_name = k.location_name AND lost.kind = k.kind), 0) AS lost_runs
FROM k WHERE kind IS NOT NULL GROUP BY k.location_name, k.kind

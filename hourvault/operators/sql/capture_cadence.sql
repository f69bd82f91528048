WITH u AS (
  SELECT DISTINCT raw_object_key, location_name,
         timezone('UTC', capture_datetime_utc) AS c, timezone('UTC', valid_datetime_utc) AS v,
         temperature_2m_celsius AS t
  FROM weather_forecast
  WHERE valid_datetime_utc IS NOT NULL AND capture_datetime_utc IS NOT NULL AND location_name <> ''
), vv AS (
  SELECT location_name, v, c, max(t) AS t FROM u GROUP BY location_name, v, c
), latest AS (
  SELECT location_name, v, max(c) AS c, arg_max_null(t, c) AS t, count(*) AS vintages
  FROM vv GROUP BY location_name, v
), caps AS (SELECT DISTINCT location_name, c FROM u), g AS (
  SELECT location_name, c, floor(epoch(c - lag(c) OVER (PARTITION BY location_name ORDER BY c)) / 60) AS gap FROM caps
)
SELECT location_name, count(*) AS n_captures, min(c) AS first_capture, max(c) AS last_capture,
       CAST(max(gap) AS BIGINT) AS max_gap_minutes
FROM g GROUP BY location_name

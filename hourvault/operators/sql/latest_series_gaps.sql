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
)
SELECT location_name, min(v) AS first_valid, max(v) AS last_valid,
       CAST(floor(epoch(max(v) - min(v)) / 3600) + 1 AS BIGINT) AS expected_hours,
       count(*) AS present_hours,
       CAST(floor(epoch(max(v) - min(v)) / 3600) + 1 - count(*) AS BIGINT) AS missing_hours,
       count(*) FILTER (WHERE t IS NULL) AS null_hours
FROM latest GROUP BY location_name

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
SELECT * FROM (
  SELECT location_name, v AS valid_datetime_utc, c AS capture_datetime_utc,
         lag(c) OVER w AS previous_capture, t AS temperature_2m_celsius,
         lag(t) OVER w AS previous_temperature, t - lag(t) OVER w AS revision
  FROM vv WINDOW w AS (PARTITION BY location_name, v ORDER BY c)
) WHERE previous_capture IS NOT NULL

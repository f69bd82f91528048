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
), d AS (
  SELECT location_name, CAST(v AS DATE) AS valid_date, avg(t) AS m FROM latest GROUP BY location_name, CAST(v AS DATE)
)
SELECT location_name, valid_date, CASE WHEN m IS NOT NULL THEN greatest(0.0, 18.0 - m) END AS hdd,
       CASE WHEN m IS NOT NULL THEN greatest(0.0, m - 18.0) END AS cdd
FROM d

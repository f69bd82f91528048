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
SELECT location_name, CAST(v AS DATE) AS valid_date, count(DISTINCT c) AS vintages, count(DISTINCT v) AS valid_hours,
       count(*) AS rows
FROM (SELECT DISTINCT * FROM (
  SELECT raw_object_key, location_name, capture_datetime_utc AS c0, valid_datetime_utc AS v0, valid_hour,
         temperature_2m_celsius, valid_year, valid_month, valid_day,
         timezone('UTC', capture_datetime_utc) AS c, timezone('UTC', valid_datetime_utc) AS v
  FROM weather_forecast
  WHERE valid_datetime_utc IS NOT NULL AND capture_datetime_utc IS NOT NULL AND location_name <> ''))
GROUP BY location_name, CAST(v AS DATE)

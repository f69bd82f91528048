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
SELECT location_name, rank, valid_datetime_utc, temperature_2m_celsius FROM (
  SELECT location_name, CAST(row_number() OVER (PARTITION BY location_name ORDER BY t, v) AS INTEGER) AS rank,
         v AS valid_datetime_utc, t AS temperature_2m_celsius
  FROM latest WHERE t IS NOT NULL
) WHERE rank <= 3

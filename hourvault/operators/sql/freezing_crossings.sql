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
SELECT a.location_name, a.v AS valid_datetime_utc,
       CASE WHEN b.t < 0 AND a.t >= 0 THEN 'thaw' ELSE 'freeze' END AS direction
FROM latest a JOIN latest b ON a.location_name = b.location_name AND b.v = a.v - INTERVAL 1 HOUR
WHERE a.t IS NOT NULL AND b.t IS NOT NULL AND ((b.t < 0 AND a.t >= 0) OR (b.t >= 0 AND a.t < 0))

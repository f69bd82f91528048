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
), s AS (
  SELECT location_name, hour(v) AS h, avg(t) AS m, stddev_pop(t) AS sd FROM latest WHERE t IS NOT NULL GROUP BY ALL
)
SELECT l.location_name, l.v AS valid_datetime_utc, l.t AS temperature_2m_celsius, (l.t - s.m) / s.sd AS z
FROM latest l JOIN s ON l.location_name = s.location_name AND hour(l.v) = s.h
WHERE l.t IS NOT NULL AND s.sd > 0 AND abs(l.t - s.m) > 3 * s.sd

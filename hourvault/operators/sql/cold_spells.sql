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
  SELECT location_name, v, t, coalesce(t <= -20.0, false) AS cold,
         lag(v) OVER w AS pv, lag(coalesce(t <= -20.0, false)) OVER w AS pcold
  FROM latest WINDOW w AS (PARTITION BY location_name ORDER BY v)
), starts AS (
  SELECT *, CASE WHEN coalesce(pcold, false) AND pv = v - INTERVAL 1 HOUR THEN 0 ELSE 1 END AS st FROM s WHERE cold
), g AS (
  SELECT *, sum(st) OVER (PARTITION BY location_name ORDER BY v ROWS UNBOUNDED PRECEDING) AS spell FROM starts
)
SELECT location_name, min(v) AS spell_start, max(v) AS spell_end, CAST(count(*) AS INTEGER) AS hours, min(t) AS min_temp
FROM g GROUP BY location_name, spell

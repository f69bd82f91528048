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
), pairs AS (
  SELECT vv.location_name, CAST(floor(epoch(vv.v - vv.c) / 86400) AS INTEGER) AS lead_day, vv.t AS x, latest.t AS y
  FROM vv JOIN latest USING (location_name, v)
  WHERE vv.c < latest.c AND vv.v >= vv.c AND vv.t IS NOT NULL AND latest.t IS NOT NULL
)
SELECT lead_day, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope, count(*) AS n, regr_r2(y, x) AS r2
FROM pairs GROUP BY lead_day HAVING count(*) >= 2 AND var_pop(x) > 0

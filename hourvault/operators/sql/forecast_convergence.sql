WITH v AS (
  SELECT location_name, timezone('UTC', valid_datetime_utc) AS v, timezone('UTC', capture_datetime_utc) AS c,
         max(temperature_2m_celsius) AS t
  FROM weather_forecast
  WHERE location_name <> '' AND valid_datetime_utc IS NOT NULL AND capture_datetime_utc IS NOT NULL GROUP BY ALL
), f AS (
  SELECT location_name, v, arg_max_null(t, c) AS final FROM v GROUP BY ALL
), s AS (
  SELECT location_name, v, min(c) AS settled FROM v JOIN f USING (location_name, v)
  WHERE t IS NOT NULL AND final IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM v AS w WHERE w.location_name = v.location_name AND w.v = v.v AND w.c >= v.c
      AND round(abs(w.t - f.final), 6) > 1)
  GROUP BY ALL
)
SELECT location_name, v AS valid_datetime_utc, settled AS settled_capture, (epoch(v) - epoch(settled)) / 3600 AS lead_hours
FROM f LEFT JOIN s USING (location_name, v)

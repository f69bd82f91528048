WITH v AS (
  SELECT location_name, valid_datetime_utc AS v, capture_datetime_utc AS c, max(temperature_2m_celsius) AS t
  FROM weather_forecast WHERE location_name <> '' AND valid_datetime_utc >= capture_datetime_utc
  GROUP BY ALL
), o AS (
  SELECT DISTINCT ON (location_name, observed_at) location_name, observed_at AS v, temperature_2m_celsius AS t, reported_at
  FROM observations ORDER BY location_name, observed_at, reported_at DESC, temperature_2m_celsius DESC NULLS LAST
)
SELECT location_name, v AS valid_datetime_utc, c AS capture_datetime_utc, v.t AS forecast_celsius,
       o.t AS observed_celsius, v.t - o.t AS error_celsius, reported_at
FROM v JOIN o USING (location_name, v) WHERE v.t IS NOT NULL AND o.t IS NOT NULL

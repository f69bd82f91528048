WITH v AS (
  SELECT location_name, valid_datetime_utc AS v, capture_datetime_utc AS c, max(temperature_2m_celsius) AS t
  FROM weather_forecast WHERE location_name <> '' AND valid_datetime_utc >= capture_datetime_utc
  GROUP BY ALL
), o AS (
  SELECT DISTINCT ON (location_name, observed_at) location_name, observed_at AS v, temperature_2m_celsius AS t
  FROM observations ORDER BY location_name, observed_at, reported_at DESC, temperature_2m_celsius DESC NULLS LAST
)
SELECT location_name, CAST(floor((epoch(v.v) - epoch(v.c)) / 86400) AS INTEGER) AS lead_day,
       count(*) AS n, avg(abs(v.t - o.t)) AS mean_abs_error
FROM v JOIN o USING (location_name, v) WHERE v.t IS NOT NULL AND o.t IS NOT NULL GROUP BY ALL

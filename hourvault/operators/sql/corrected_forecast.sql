WITH v AS (
  SELECT location_name, valid_datetime_utc AS v, capture_datetime_utc AS c, max(temperature_2m_celsius) AS t
  FROM weather_forecast WHERE location_name <> '' AND valid_datetime_utc >= capture_datetime_utc
  GROUP BY ALL
), o AS (
  SELECT DISTINCT ON (location_name, observed_at) location_name, observed_at AS v, temperature_2m_celsius AS t
  FROM observations ORDER BY location_name, observed_at, reported_at DESC, temperature_2m_celsius DESC NULLS LAST
), bias AS (
  SELECT location_name, CAST(floor((epoch(v.v) - epoch(v.c)) / 86400) AS INTEGER) AS lead_day, count(*) AS n, avg(v.t - o.t) AS bias
  FROM v JOIN o USING (location_name, v) WHERE v.t IS NOT NULL AND o.t IS NOT NULL GROUP BY ALL
), every AS (
  SELECT location_name, valid_datetime_utc AS v, capture_datetime_utc AS c, max(temperature_2m_celsius) AS t
  FROM weather_forecast WHERE location_name <> '' AND valid_datetime_utc IS NOT NULL AND capture_datetime_utc IS NOT NULL
  GROUP BY ALL
), latest AS (
  SELECT location_name, v, max(c) AS c, arg_max_null(t, c) AS t FROM every GROUP BY ALL
), led AS (
  SELECT *, CAST(floor((epoch(v) - epoch(c)) / 86400) AS INTEGER) AS lead_day FROM latest WHERE v >= c
)
SELECT location_name, v AS valid_datetime_utc, c AS capture_datetime_utc, lead_day, t AS temperature_2m_celsius,
       coalesce(n, 0) AS n_pairs, t - coalesce(bias, 0) AS corrected_celsius
FROM led LEFT JOIN bias USING (location_name, lead_day)

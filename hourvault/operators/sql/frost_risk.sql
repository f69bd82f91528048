WITH v AS (
  SELECT location_name, valid_datetime_utc AS v, capture_datetime_utc AS c, max(temperature_2m_celsius) AS t
  FROM weather_forecast WHERE location_name <> '' AND valid_datetime_utc IS NOT NULL AND capture_datetime_utc IS NOT NULL
  GROUP BY ALL
), o AS (
  SELECT DISTINCT ON (location_name, observed_at) location_name, observed_at AS v, temperature_2m_celsius AS t
  FROM observations ORDER BY location_name, observed_at, reported_at DESC, temperature_2m_celsius DESC NULLS LAST
), errors AS (
  SELECT location_name, CAST(floor((epoch(v.v) - epoch(v.c)) / 86400) AS INTEGER) AS lead_day, v.t - o.t AS error
  FROM v JOIN o USING (location_name, v) WHERE v.v >= v.c AND v.t IS NOT NULL AND o.t IS NOT NULL
), latest AS (
  SELECT location_name, v, max(c) AS c, arg_max_null(t, c) AS t FROM v GROUP BY ALL
), led AS (
  SELECT *, CAST(floor((epoch(v) - epoch(c)) / 86400) AS INTEGER) AS lead_day FROM latest WHERE v >= c AND t IS NOT NULL
)
SELECT location_name, v AS valid_datetime_utc, c AS capture_datetime_utc, lead_day, t AS temperature_2m_celsius,
       count(error) AS n_pairs,
       count(*) FILTER (round(t - error, 6) < 0) / nullif(count(error), 0) AS frost_probability
FROM led LEFT JOIN errors USING (location_name, lead_day)
GROUP BY ALL

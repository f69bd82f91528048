WITH g AS (
  SELECT raw_object_key, count(*) AS n FROM weather_forecast
  GROUP BY raw_object_key, capture_datetime_utc, valid_datetime_utc, valid_hour, temperature_2m_celsius,
           location_name, valid_year, valid_month, valid_day
)
SELECT raw_object_key, max(n) AS copies, CAST(sum(n - 1) AS BIGINT) AS repeated_rows
FROM g WHERE n >= 2 GROUP BY raw_object_key

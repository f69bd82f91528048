SELECT raw_object_key, timezone('UTC', capture_datetime_utc) AS capture_datetime_utc,
       timezone('UTC', valid_datetime_utc) AS valid_datetime_utc, valid_hour, temperature_2m_celsius,
       location_name, valid_year, valid_month, valid_day
FROM weather_forecast
ORDER BY location_name NULLS FIRST, capture_datetime_utc NULLS FIRST, valid_datetime_utc NULLS FIRST,
         raw_object_key NULLS FIRST, temperature_2m_celsius NULLS FIRST
LIMIT 5

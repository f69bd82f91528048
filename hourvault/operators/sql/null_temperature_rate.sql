SELECT location_name, CAST(timezone('UTC', capture_datetime_utc) AS DATE) AS capture_date, count(*) AS rows,
       count(*) FILTER (WHERE temperature_2m_celsius IS NULL) AS null_rows,
       count(*) FILTER (WHERE temperature_2m_celsius IS NULL) / count(*) AS null_share
FROM weather_forecast WHERE capture_datetime_utc IS NOT NULL
GROUP BY location_name, CAST(timezone('UTC', capture_datetime_utc) AS DATE)

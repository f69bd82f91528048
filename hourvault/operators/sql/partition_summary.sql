SELECT location_name, valid_year, valid_month, valid_day, count(*) AS rows,
       count(DISTINCT raw_object_key) AS documents, count(DISTINCT capture_datetime_utc) AS vintages,
       count(*) FILTER (WHERE temperature_2m_celsius IS NULL) AS null_temperatures
FROM weather_forecast GROUP BY location_name, valid_year, valid_month, valid_day

WITH k AS (
  SELECT object_key, body, timezone('UTC', archived_at) AS archived_at,
         regexp_extract(object_key, '[^/]*$') AS raw_object_key,
         regexp_extract(object_key, '(^|/)location_name=([^/]*)/', 2) AS location_name,
         CASE WHEN regexp_matches(object_key, '(^|/)capture_year=[0-9]{4}/')
               AND regexp_matches(object_key, '(^|/)capture_month=[0-9]{2}/')
               AND regexp_matches(object_key, '(^|/)capture_day=[0-9]{2}/')
               AND regexp_matches(object_key, '(^|/)capture_hour=[0-9]{2}/')
               AND regexp_matches(object_key, '(^|/)capture_minute=[0-9]{2}/')
          THEN try_strptime(
            regexp_extract(object_key, '(^|/)capture_year=([0-9]{4})/', 2) ||
            regexp_extract(object_key, '(^|/)capture_month=([0-9]{2})/', 2) ||
            regexp_extract(object_key, '(^|/)capture_day=([0-9]{2})/', 2) ||
            regexp_extract(object_key, '(^|/)capture_hour=([0-9]{2})/', 2) ||
            regexp_extract(object_key, '(^|/)capture_minute=([0-9]{2})/', 2), '%Y%m%d%H%M') END AS capture_datetime_utc
  FROM raw_objects
), d AS (
  SELECT k.*, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc FROM k
), a AS (
  SELECT object_key, raw_object_key, location_name, capture_datetime_utc,
         CASE WHEN json_type(doc, '$.hourly.time') = 'ARRAY' THEN CAST(json_extract(doc, '$.hourly.time') AS VARCHAR[]) END AS times,
         CASE WHEN json_type(doc, '$.hourly.temperature_2m') = 'ARRAY' THEN CAST(json_extract(doc, '$.hourly.temperature_2m') AS DOUBLE[]) END AS temps
  FROM d WHERE doc IS NOT NULL
), r AS (
  SELECT object_key, raw_object_key, location_name, capture_datetime_utc, temps[i] AS temperature_2m_celsius,
         CASE WHEN regexp_full_match(times[i], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
              THEN try_strptime(times[i], '%Y-%m-%dT%H:%M') END AS v
  FROM a, range(1, greatest(len(times), len(temps)) + 1) AS g(i)
  WHERE times IS NOT NULL AND temps IS NOT NULL
)
SELECT raw_object_key, capture_datetime_utc, v AS valid_datetime_utc, CAST(hour(v) AS INTEGER) AS valid_hour,
       temperature_2m_celsius, location_name, CAST(year(v) AS INTEGER) AS valid_year,
       CAST(month(v) AS INTEGER) AS valid_month, CAST(day(v) AS INTEGER) AS valid_day
FROM r
WHERE raw_object_key NOT IN (SELECT raw_object_key FROM weather_forecast WHERE raw_object_key IS NOT NULL)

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
  SELECT object_key, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc FROM k
), a AS (
  SELECT object_key, CAST(json_extract(doc, '$.hourly.time') AS VARCHAR[]) AS times
  FROM d WHERE doc IS NOT NULL AND json_type(doc, '$.hourly.time') = 'ARRAY'
), e AS (
  SELECT object_key, CAST(i AS INTEGER) AS position, times[i] AS time_text FROM a, range(1, len(times) + 1) AS g(i)
)
SELECT object_key, position, time_text FROM e
WHERE time_text IS NULL OR NOT regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
   OR try_strptime(time_text, '%Y-%m-%dT%H:%M') IS NULL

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
), c AS (
  SELECT * FROM d WHERE doc IS NOT NULL AND json_type(doc, '$.hourly.precipitation') = 'ARRAY'
     AND location_name <> '' AND capture_datetime_utc IS NOT NULL
), newest AS (
  SELECT location_name, arg_max(doc, (capture_datetime_utc, archived_at, object_key)) AS doc FROM c GROUP BY location_name
), a AS (
  SELECT location_name,
         CASE WHEN json_type(doc, '$.hourly.time') = 'ARRAY' THEN CAST(json_extract(doc, '$.hourly.time') AS VARCHAR[]) ELSE [] END AS times,
         CAST(json_extract(doc, '$.hourly.precipitation') AS DOUBLE[]) AS p
  FROM newest
), r AS (
  SELECT location_name, p[i] AS mm,
         CASE WHEN regexp_full_match(times[i], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
              THEN try_strptime(times[i], '%Y-%m-%dT%H:%M') END AS v
  FROM a, range(1, greatest(len(times), len(p)) + 1) AS g(i)
)
SELECT location_name, CAST(v AS DATE) AS valid_date, sum(mm) AS total_mm, count(*) AS hours
FROM r WHERE v IS NOT NULL GROUP BY location_name, CAST(v AS DATE)

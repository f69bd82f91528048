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
), l AS (
  SELECT location_name, epoch_us(archived_at - capture_datetime_utc) / 1e6 AS lag
  FROM k WHERE capture_datetime_utc IS NOT NULL AND location_name <> ''
)
SELECT location_name, count(*) AS n_objects, max(lag) AS max_lag_seconds, count(*) FILTER (WHERE lag > 3600) AS n_late
FROM l GROUP BY location_name

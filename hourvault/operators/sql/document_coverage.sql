WITH d AS (
  SELECT object_key, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc FROM raw_objects
), e AS (
  SELECT object_key, doc,
         CASE WHEN json_type(doc, '$.hourly.time') = 'ARRAY' THEN CAST(json_extract(doc, '$.hourly.time') AS VARCHAR[]) END AS times,
         CASE WHEN json_type(doc, '$.hourly.temperature_2m') = 'ARRAY' THEN CAST(json_extract(doc, '$.hourly.temperature_2m') AS DOUBLE[]) END AS temps
  FROM d WHERE doc IS NOT NULL
)
SELECT object_key, CAST(len(times) AS INTEGER) AS n_times, CAST(len(temps) AS INTEGER) AS n_temperatures,
       list_min(list_transform(times, lambda x: try_strptime(x, '%Y-%m-%dT%H:%M'))) AS first_valid,
       list_max(list_transform(times, lambda x: try_strptime(x, '%Y-%m-%dT%H:%M'))) AS last_valid,
       CAST(len(list_filter(times, lambda x: try_strptime(x, '%Y-%m-%dT%H:%M') IS NULL OR NOT regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}'))) AS INTEGER) AS n_bad_times,
       CAST(len(list_filter(temps, lambda x: x IS NULL)) AS INTEGER) AS n_null_temperatures
FROM e

WITH d AS (
  SELECT object_key, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc FROM raw_objects
), r AS (
  SELECT object_key,
         CASE WHEN doc IS NULL THEN 'unparsable'
              WHEN json_type(doc, '$.hourly.temperature_2m') IS DISTINCT FROM 'ARRAY' THEN 'no_temperature'
              WHEN json_type(doc, '$.hourly.time') IS DISTINCT FROM 'ARRAY' THEN 'no_time'
              WHEN json_array_length(doc, '$.hourly.time') = 0 AND json_array_length(doc, '$.hourly.temperature_2m') = 0 THEN 'empty'
         END AS reason
  FROM d
)
SELECT object_key, reason FROM r WHERE reason IS NOT NULL

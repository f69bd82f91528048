WITH c AS (
  SELECT *, round(latitude, 6) AS lat6, round(longitude, 6) AS lon6,
         CASE WHEN location_name IS NULL OR latitude IS NULL OR longitude IS NULL OR temperature_2m IS NULL
                OR relative_humidity_2m IS NULL OR precipitation IS NULL OR wind_speed_10m IS NULL
                OR wind_direction_10m IS NULL OR pressure_msl IS NULL THEN 'missing_field'
              WHEN abs(round(latitude, 6)) > 999.999999 OR abs(round(longitude, 6)) > 999.999999 THEN 'coordinate_out_of_range'
         END AS invalid
  FROM location_config
), names AS (
  SELECT location_name, count(DISTINCT (lat6, lon6, temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m,
         wind_direction_10m, pressure_msl)) AS variants,
         min(timezone('UTC', meta_created_at)) AS created, max(timezone('UTC', meta_updated_at)) AS updated,
         any_value(lat6) AS lat6, any_value(lon6) AS lon6, any_value(temperature_2m) AS temperature_2m,
         any_value(relative_humidity_2m) AS relative_humidity_2m, any_value(precipitation) AS precipitation,
         any_value(wind_speed_10m) AS wind_speed_10m, any_value(wind_direction_10m) AS wind_direction_10m,
         any_value(pressure_msl) AS pressure_msl
  FROM c WHERE invalid IS NULL GROUP BY location_name
)
SELECT location_name, CAST(lat6 AS DECIMAL(9,6)) AS latitude, CAST(lon6 AS DECIMAL(9,6)) AS longitude,
       temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m, wind_direction_10m, pressure_msl,
       coalesce(created, TIMESTAMP '2026-03-02 00:00:00') AS meta_created_at,
       coalesce(updated, TIMESTAMP '2026-03-02 00:00:00') AS meta_updated_at
FROM names WHERE variants = 1

-- The fact table after applying the accepted observation batches.
WITH rejected AS (
  SELECT DISTINCT batch_id FROM observation_updates
  WHERE station_id IS NULL OR observation_timestamp IS NULL
     OR station_id NOT IN (SELECT station_id FROM stations)
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, observation_timestamp
                                 ORDER BY fetched_at DESC, batch_id DESC, pos DESC) AS rn
    FROM observation_updates WHERE batch_id NOT IN (SELECT batch_id FROM rejected)
  ) d WHERE rn = 1
)
SELECT station_id, observation_timestamp, temperature, dewpoint, wind_speed, barometric_pressure,
       relative_humidity, precipitation_last_hour
FROM weather_observations w
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.station_id = w.station_id
                  AND l.observation_timestamp = w.observation_timestamp)
UNION ALL
SELECT station_id, observation_timestamp, temperature, dewpoint, wind_speed, barometric_pressure,
       relative_humidity, precipitation_last_hour
FROM latest

-- One row per incoming observation key: the row applied last.
SELECT station_id, observation_timestamp, batch_id, pos, temperature, dewpoint, wind_speed,
       barometric_pressure, relative_humidity, precipitation_last_hour
FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, observation_timestamp
                               ORDER BY fetched_at DESC, batch_id DESC, pos DESC) AS rn
  FROM observation_updates
  WHERE station_id IS NOT NULL AND observation_timestamp IS NOT NULL
) d WHERE rn = 1

-- Stored measurements the upsert changes, with old and new values.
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
), j AS (
  SELECT w.station_id, w.observation_timestamp,
         w.temperature AS o1, l.temperature AS n1, w.dewpoint AS o2, l.dewpoint AS n2,
         w.wind_speed AS o3, l.wind_speed AS n3, w.barometric_pressure AS o4, l.barometric_pressure AS n4,
         w.relative_humidity AS o5, l.relative_humidity AS n5,
         w.precipitation_last_hour AS o6, l.precipitation_last_hour AS n6
  FROM weather_observations w JOIN latest l USING (station_id, observation_timestamp)
), u AS (
  SELECT station_id, observation_timestamp, 'temperature' AS measure, o1 AS old_value, n1 AS new_value FROM j
  UNION ALL SELECT station_id, observation_timestamp, 'dewpoint', o2, n2 FROM j
  UNION ALL SELECT station_id, observation_timestamp, 'wind_speed', o3, n3 FROM j
  UNION ALL SELECT station_id, observation_timestamp, 'barometric_pressure', o4, n4 FROM j
  UNION ALL SELECT station_id, observation_timestamp, 'relative_humidity', o5, n5 FROM j
  UNION ALL SELECT station_id, observation_timestamp, 'precipitation_last_hour', o6, n6 FROM j
)
SELECT * FROM u WHERE old_value IS DISTINCT FROM new_value

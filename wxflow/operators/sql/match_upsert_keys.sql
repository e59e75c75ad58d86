-- Stored keys that accepted batch rows name, with how many rows name each.
WITH rejected AS (
  SELECT DISTINCT batch_id FROM observation_updates
  WHERE station_id IS NULL OR observation_timestamp IS NULL
     OR station_id NOT IN (SELECT station_id FROM stations)
), c AS (
  SELECT station_id, observation_timestamp, count(*) AS n_rows
  FROM observation_updates WHERE batch_id NOT IN (SELECT batch_id FROM rejected)
  GROUP BY 1, 2
)
SELECT c.station_id, c.observation_timestamp, c.n_rows FROM c
WHERE EXISTS (SELECT 1 FROM weather_observations w WHERE w.station_id = c.station_id
              AND w.observation_timestamp = c.observation_timestamp)

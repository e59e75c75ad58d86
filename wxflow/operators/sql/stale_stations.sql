-- Stations without a report in the 24 hours before 2024-01-31 00:00 UTC.
WITH l AS (
  SELECT station_id, max(observation_timestamp) AS latest_observation
  FROM weather_observations GROUP BY station_id
)
SELECT s.station_id, l.latest_observation,
       (epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00+00') - epoch_us(l.latest_observation)) / 3.6e9 AS hours_since
FROM stations s LEFT JOIN l USING (station_id)
WHERE l.latest_observation IS NULL
   OR l.latest_observation < TIMESTAMPTZ '2024-01-30 00:00:00+00'

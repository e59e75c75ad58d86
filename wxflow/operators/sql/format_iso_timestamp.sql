-- Stored instants as ISO 8601 text with a +00:00 offset, fraction only when non-zero.
SELECT station_id, observation_timestamp,
       strftime(observation_timestamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN epoch_us(observation_timestamp) % 1000000 <> 0
               THEN '.' || lpad(CAST(((epoch_us(observation_timestamp) % 1000000) + 1000000) % 1000000 AS VARCHAR), 6, '0')
               ELSE '' END
       || '+00:00' AS iso_text
FROM weather_observations

-- Stored reports timestamped after 2024-01-31 00:00 UTC.
SELECT station_id, observation_timestamp,
       (epoch_us(observation_timestamp) - epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00+00')) / 3.6e9 AS hours_ahead
FROM weather_observations
WHERE observation_timestamp > TIMESTAMPTZ '2024-01-31 00:00:00+00'

-- Readings with a wind speed from 2024-01-24 00:00 UTC on, no upper bound.
SELECT station_id, observation_timestamp, wind_speed
FROM weather_observations
WHERE observation_timestamp >= TIMESTAMPTZ '2024-01-24 00:00:00+00' AND wind_speed IS NOT NULL

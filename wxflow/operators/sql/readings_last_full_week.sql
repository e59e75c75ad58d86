-- Readings with a temperature in the last full week before 2024-01-31 00:00 UTC.
SELECT station_id, observation_timestamp, temperature
FROM weather_observations
WHERE observation_timestamp >= TIMESTAMPTZ '2024-01-22 00:00:00+00'
  AND observation_timestamp < TIMESTAMPTZ '2024-01-29 00:00:00+00'
  AND temperature IS NOT NULL

-- Stored observations from 2024-01-22 00:00 UTC (inclusive) to 2024-01-29 00:00 UTC (exclusive).
SELECT station_id, observation_timestamp, temperature, dewpoint, wind_speed, barometric_pressure,
       relative_humidity, precipitation_last_hour
FROM weather_observations
WHERE observation_timestamp >= TIMESTAMPTZ '2024-01-22 00:00:00+00'
  AND observation_timestamp < TIMESTAMPTZ '2024-01-29 00:00:00+00'

-- Weekly average of each measurement per station, last full week before 2024-01-31 00:00 UTC.
WITH u AS (
  SELECT station_id, observation_timestamp, measure, value
  FROM (
    UNPIVOT (
      SELECT station_id, observation_timestamp, temperature, dewpoint, wind_speed,
             barometric_pressure, relative_humidity, precipitation_last_hour
      FROM weather_observations
      WHERE observation_timestamp >= TIMESTAMPTZ '2024-01-22 00:00:00+00'
        AND observation_timestamp < TIMESTAMPTZ '2024-01-29 00:00:00+00'
    ) ON temperature, dewpoint, wind_speed, barometric_pressure, relative_humidity,
         precipitation_last_hour
    INTO NAME measure VALUE value
  )
  WHERE value IS NOT NULL
), a AS (
  SELECT station_id, measure, sum(CAST(round(value * 100) AS BIGINT)) AS s, count(*) AS n,
         min(observation_timestamp) AS first_observation, max(observation_timestamp) AS last_observation
  FROM u GROUP BY station_id, measure
)
SELECT station_id, measure, sign(s) * ((2 * abs(s) + n) // (2 * n)) / 1e2 AS avg_value,
       n AS n_readings, first_observation, last_observation
FROM a

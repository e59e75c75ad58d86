-- Weekly average temperature per station, last full week before 2024-01-31 00:00 UTC.
WITH a AS (
  SELECT station_id,
         sum(CAST(round(temperature * 100) AS BIGINT)) AS s,
         count(temperature) AS n,
         min(observation_timestamp) AS first_observation,
         max(observation_timestamp) AS last_observation
  FROM weather_observations
  WHERE observation_timestamp >= TIMESTAMPTZ '2024-01-22 00:00:00+00'
    AND observation_timestamp < TIMESTAMPTZ '2024-01-29 00:00:00+00'
    AND temperature IS NOT NULL
  GROUP BY station_id
)
SELECT station_id, sign(s) * ((2 * abs(s) + n) // (2 * n)) / 1e2 AS avg_temperature,
       first_observation, last_observation
FROM a

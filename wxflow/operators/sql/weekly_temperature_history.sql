-- Weekly temperature average for every station and Monday-to-Monday UTC week.
WITH a AS (
  SELECT station_id,
         CAST(date_trunc('week', observation_timestamp AT TIME ZONE 'UTC') AS DATE) AS week_start,
         sum(CAST(round(temperature * 100) AS BIGINT)) AS s, count(temperature) AS n,
         min(observation_timestamp) AS first_observation, max(observation_timestamp) AS last_observation
  FROM weather_observations WHERE temperature IS NOT NULL
  GROUP BY 1, 2
)
SELECT station_id, week_start, sign(s) * ((2 * abs(s) + n) // (2 * n)) / 1e2 AS avg_temperature,
       n AS n_readings, first_observation, last_observation
FROM a

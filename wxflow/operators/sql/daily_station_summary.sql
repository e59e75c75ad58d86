-- Per station and UTC day: readings, temperature range and mean, total precipitation.
WITH a AS (
  SELECT station_id, CAST(observation_timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
         count(*) AS n_readings, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
         sum(CAST(round(temperature * 100) AS BIGINT)) AS s, count(temperature) AS n,
         sum(CAST(round(precipitation_last_hour * 100) AS BIGINT)) AS p
  FROM weather_observations GROUP BY 1, 2
)
SELECT station_id, day, n_readings, min_temperature, max_temperature,
       CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + n) // (2 * n)) / 1e2 END AS avg_temperature,
       p / 1e2 AS total_precipitation
FROM a

-- Largest consecutive change of each measurement per station from 2024-01-24 00:00 UTC on.
WITH u AS (
  SELECT station_id, observation_timestamp, measure, value
  FROM (
    UNPIVOT (
      SELECT station_id, observation_timestamp, temperature, dewpoint, wind_speed,
             barometric_pressure, relative_humidity, precipitation_last_hour
      FROM weather_observations
      WHERE observation_timestamp >= TIMESTAMPTZ '2024-01-24 00:00:00+00'
    ) ON temperature, dewpoint, wind_speed, barometric_pressure, relative_humidity,
         precipitation_last_hour
    INTO NAME measure VALUE value
  )
  WHERE value IS NOT NULL
), l AS (
  SELECT *, lag(value) OVER w AS prev_value, lag(observation_timestamp) OVER w AS prev_t
  FROM u WINDOW w AS (PARTITION BY station_id, measure ORDER BY observation_timestamp)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, measure
              ORDER BY abs(value - prev_value) DESC, observation_timestamp) AS rn
  FROM l WHERE prev_t IS NOT NULL
)
SELECT station_id, measure, round(abs(value - prev_value), 2) AS max_change,
       prev_t AS first_observation, observation_timestamp AS last_observation
FROM r WHERE rn = 1

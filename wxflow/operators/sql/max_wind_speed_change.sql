-- Largest consecutive wind-speed change per station from 2024-01-24 00:00 UTC on.
WITH l AS (
  SELECT station_id, observation_timestamp, wind_speed,
         lag(wind_speed) OVER w AS prev_wind_speed,
         lag(observation_timestamp) OVER w AS prev_observation_timestamp
  FROM weather_observations
  WHERE observation_timestamp >= TIMESTAMPTZ '2024-01-24 00:00:00+00' AND wind_speed IS NOT NULL
  WINDOW w AS (PARTITION BY station_id ORDER BY observation_timestamp)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY station_id
              ORDER BY abs(wind_speed - prev_wind_speed) DESC, observation_timestamp) AS rn
  FROM l WHERE prev_wind_speed IS NOT NULL
)
SELECT station_id, round(abs(wind_speed - prev_wind_speed), 2) AS max_wind_speed_change,
       prev_observation_timestamp AS first_observation, observation_timestamp AS last_observation
FROM r WHERE rn = 1

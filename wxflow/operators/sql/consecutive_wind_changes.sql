-- Every consecutive wind-speed pair per station from 2024-01-24 00:00 UTC on.
WITH l AS (
  SELECT station_id, observation_timestamp, wind_speed,
         lag(wind_speed) OVER w AS prev_wind_speed,
         lag(observation_timestamp) OVER w AS prev_observation_timestamp
  FROM weather_observations
  WHERE observation_timestamp >= TIMESTAMPTZ '2024-01-24 00:00:00+00' AND wind_speed IS NOT NULL
  WINDOW w AS (PARTITION BY station_id ORDER BY observation_timestamp)
)
SELECT station_id, prev_observation_timestamp, observation_timestamp, prev_wind_speed, wind_speed,
       abs(wind_speed - prev_wind_speed) AS wind_speed_change
FROM l WHERE prev_observation_timestamp IS NOT NULL

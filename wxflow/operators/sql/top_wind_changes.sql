-- The three largest consecutive wind-speed changes per station from 2024-01-24 00:00 UTC on.
WITH l AS (
  SELECT station_id, observation_timestamp, wind_speed,
         lag(wind_speed) OVER w AS prev_wind_speed,
         lag(observation_timestamp) OVER w AS prev_observation_timestamp
  FROM weather_observations
  WHERE observation_timestamp >= TIMESTAMPTZ '2024-01-24 00:00:00+00' AND wind_speed IS NOT NULL
  WINDOW w AS (PARTITION BY station_id ORDER BY observation_timestamp)
), r AS (
  SELECT station_id, prev_observation_timestamp, observation_timestamp,
         abs(wind_speed - prev_wind_speed) AS wind_speed_change,
         row_number() OVER (PARTITION BY station_id
             ORDER BY abs(wind_speed - prev_wind_speed) DESC, observation_timestamp) AS rank
  FROM l WHERE prev_observation_timestamp IS NOT NULL
)
SELECT station_id, CAST(rank AS INTEGER) AS rank, prev_observation_timestamp, observation_timestamp,
       wind_speed_change
FROM r WHERE rank <= 3

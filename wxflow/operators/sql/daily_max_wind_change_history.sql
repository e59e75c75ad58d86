-- For every station and UTC day D, the largest wind change among pairs formed inside
-- [D + 1 day - 7 days, D + 1 day), by brute force over every (pair, day) combination.
WITH l AS (
  SELECT station_id, observation_timestamp AS t, wind_speed AS w,
         lag(wind_speed) OVER s AS pw, lag(observation_timestamp) OVER s AS pt
  FROM weather_observations WHERE wind_speed IS NOT NULL
  WINDOW s AS (PARTITION BY station_id ORDER BY observation_timestamp)
), pairs AS (
  SELECT station_id, pt, t, abs(w - pw) AS change FROM l WHERE pt IS NOT NULL
), days AS (
  SELECT CAST(d AS DATE) AS day
  FROM (SELECT min(observation_timestamp AT TIME ZONE 'UTC') AS lo,
               max(observation_timestamp AT TIME ZONE 'UTC') AS hi FROM weather_observations) b,
       generate_series(CAST(lo AS DATE), CAST(hi AS DATE) + INTERVAL 7 DAY, INTERVAL 1 DAY) g(d)
), c AS (
  SELECT p.*, d.day,
         row_number() OVER (PARTITION BY p.station_id, d.day ORDER BY p.change DESC, p.t) AS rn
  FROM pairs p JOIN days d
    ON p.pt AT TIME ZONE 'UTC' >= CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 7 DAY
   AND p.t AT TIME ZONE 'UTC' < CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY
)
SELECT station_id, day, round(change, 2) AS max_wind_speed_change,
       pt AS first_observation, t AS last_observation
FROM c WHERE rn = 1

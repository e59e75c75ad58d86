-- Exact 10th, 50th and 90th temperature percentiles per station, last full week before 2024-01-31:
-- the value at rank ceil(q * n), minimum rank 1, in integer arithmetic.
WITH r AS (
  SELECT station_id, temperature,
         row_number() OVER (PARTITION BY station_id ORDER BY temperature) AS k,
         count(*) OVER (PARTITION BY station_id) AS n
  FROM weather_observations
  WHERE observation_timestamp >= TIMESTAMPTZ '2024-01-22 00:00:00+00'
    AND observation_timestamp < TIMESTAMPTZ '2024-01-29 00:00:00+00'
    AND temperature IS NOT NULL
)
SELECT station_id, max(n) AS n_readings,
       max(CASE WHEN k = greatest(1, (n + 9) // 10) THEN temperature END) AS p10,
       max(CASE WHEN k = greatest(1, (n + 1) // 2) THEN temperature END) AS p50,
       max(CASE WHEN k = greatest(1, (9 * n + 9) // 10) THEN temperature END) AS p90
FROM r GROUP BY station_id

-- Longest silence between consecutive reports per station from 2024-01-24 00:00 UTC on.
WITH l AS (
  SELECT station_id, observation_timestamp AS t,
         lag(observation_timestamp) OVER (PARTITION BY station_id ORDER BY observation_timestamp) AS pt
  FROM weather_observations WHERE observation_timestamp >= TIMESTAMPTZ '2024-01-24 00:00:00+00'
), r AS (
  SELECT *, (epoch_us(t) - epoch_us(pt)) / 1e6 AS gap_seconds,
         row_number() OVER (PARTITION BY station_id ORDER BY epoch_us(t) - epoch_us(pt) DESC, t) AS rn
  FROM l WHERE pt IS NOT NULL
)
SELECT station_id, pt AS gap_start, t AS gap_end, gap_seconds FROM r WHERE rn = 1

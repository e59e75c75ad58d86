-- Per batch: accepted, rows, rows reported upserted, distinct keys.
WITH rejected AS (
  SELECT DISTINCT batch_id FROM observation_updates
  WHERE station_id IS NULL OR observation_timestamp IS NULL
     OR station_id NOT IN (SELECT station_id FROM stations)
), b AS (
  SELECT batch_id, count(*) AS n_rows,
         count(DISTINCT CASE WHEN station_id IS NOT NULL AND observation_timestamp IS NOT NULL
                             THEN station_id || '|' || CAST(epoch_us(observation_timestamp) AS VARCHAR) END) AS n_keys
  FROM observation_updates GROUP BY batch_id
)
SELECT b.batch_id, r.batch_id IS NULL AS accepted, n_rows,
       CASE WHEN r.batch_id IS NULL THEN n_rows ELSE 0 END AS n_upserted, n_keys
FROM b LEFT JOIN rejected r USING (batch_id)

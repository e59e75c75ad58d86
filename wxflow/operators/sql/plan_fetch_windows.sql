-- Per request and requested station, the fetch window of a run starting at requested_at.
WITH p AS (
  SELECT request_id, requested_at, station_ids,
         CASE WHEN json_valid(station_ids) THEN json_type(station_ids) END AS kind
  FROM load_requests
), r AS (
  SELECT request_id, requested_at, json_extract_string(station_ids, '$[' || i || ']') AS requested_id
  FROM p, range(CAST(json_array_length(station_ids) AS BIGINT)) t(i) WHERE kind = 'ARRAY'
  UNION ALL
  SELECT request_id, requested_at,
         CASE WHEN kind = 'VARCHAR' THEN json_extract_string(station_ids, '$') ELSE station_ids END
  FROM p WHERE kind IS DISTINCT FROM 'ARRAY'
), d AS (SELECT DISTINCT request_id, requested_at, requested_id FROM r),
m AS (SELECT station_id, max(observation_timestamp) AS mark FROM weather_observations GROUP BY 1)
SELECT request_id, requested_id,
       CASE WHEN mark IS NULL THEN 'backfill' ELSE 'incremental' END AS mode,
       CASE WHEN mark IS NULL THEN requested_at - INTERVAL 7 DAY ELSE mark + INTERVAL 1 SECOND END AS window_start,
       requested_at AS window_end
FROM d LEFT JOIN m ON d.requested_id = m.station_id

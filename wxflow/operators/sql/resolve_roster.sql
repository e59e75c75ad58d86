-- One row per requested station id of every load request.
WITH p AS (
  SELECT request_id, station_ids,
         CASE WHEN json_valid(station_ids) THEN json_type(station_ids) END AS kind
  FROM load_requests
), arr AS (
  SELECT request_id, CAST(i AS INTEGER) AS position,
         json_extract_string(station_ids, '$[' || i || ']') AS requested_id
  FROM p, range(CAST(json_array_length(station_ids) AS BIGINT)) t(i)
  WHERE kind = 'ARRAY'
)
SELECT * FROM arr
UNION ALL
SELECT request_id, 0, CASE WHEN kind = 'VARCHAR' THEN json_extract_string(station_ids, '$')
                           ELSE station_ids END
FROM p WHERE kind IS DISTINCT FROM 'ARRAY'

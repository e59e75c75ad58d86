-- Fetch counts per requested station, fetch kind and outcome.
WITH f AS (
  SELECT 'observations' AS source, fetch_id, requested_id, http_status, body FROM observation_payloads
  UNION ALL
  SELECT 'metadata', fetch_id, requested_id, http_status, body FROM station_payloads
), c AS (
  SELECT *, coalesce(http_status = 200 AND json_valid(body)
            AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false) AS usable
  FROM f
), o AS (
  SELECT requested_id, source,
         CASE WHEN http_status IS NULL THEN 'not_reachable' WHEN http_status = 404 THEN 'not_found'
              WHEN http_status = 503 THEN 'unavailable' WHEN http_status <> 200 THEN 'api_error'
              WHEN NOT usable THEN 'bad_body'
              WHEN source = 'observations'
                   AND coalesce(CASE WHEN json_type(body, '$.features') = 'ARRAY'
                                     THEN json_array_length(body, '$.features') END, 0) = 0 THEN 'empty'
              ELSE 'ok' END AS outcome
  FROM c
)
SELECT requested_id, source, outcome, count(*) AS n FROM o GROUP BY 1, 2, 3

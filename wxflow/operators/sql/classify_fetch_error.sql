-- Failed fetches of either kind with their failure class.
WITH f AS (
  SELECT 'observations' AS source, fetch_id, requested_id, http_status, body FROM observation_payloads
  UNION ALL
  SELECT 'metadata', fetch_id, requested_id, http_status, body FROM station_payloads
), c AS (
  SELECT *, http_status = 200 AND coalesce(json_valid(body), false)
            AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS usable
  FROM f
)
SELECT source, fetch_id, requested_id, http_status,
       CASE WHEN http_status IS NULL THEN 'not_reachable' WHEN http_status = 404 THEN 'not_found'
            WHEN http_status = 503 THEN 'unavailable' WHEN http_status <> 200 THEN 'api_error'
            ELSE 'bad_body' END AS error_class
FROM c WHERE NOT coalesce(usable, false)

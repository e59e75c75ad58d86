-- Stored observations of the stations the most recent load request names.
WITH last AS (
  SELECT * FROM load_requests ORDER BY requested_at DESC, request_id DESC LIMIT 1
), p AS (
  SELECT station_ids, CASE WHEN json_valid(station_ids) THEN json_type(station_ids) END AS kind FROM last
), ids AS (
  SELECT json_extract_string(station_ids, '$[' || i || ']') AS id
  FROM p, range(CAST(json_array_length(station_ids) AS BIGINT)) t(i) WHERE kind = 'ARRAY'
  UNION ALL
  SELECT CASE WHEN kind = 'VARCHAR' THEN json_extract_string(station_ids, '$') ELSE station_ids END
  FROM p WHERE kind IS DISTINCT FROM 'ARRAY'
)
SELECT station_id, observation_timestamp, temperature, dewpoint, wind_speed, barometric_pressure,
       relative_humidity, precipitation_last_hour
FROM weather_observations WHERE station_id IN (SELECT id FROM ids)

-- Distinct reporting stations and rows per UTC day (exact).
SELECT CAST(observation_timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT station_id) AS n_stations, count(*) AS n_rows
FROM weather_observations GROUP BY 1

-- Per station and UTC day: rows, rows with a temperature, rows with a wind speed.
SELECT station_id, CAST(observation_timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS n_rows, count(temperature) AS n_temperature, count(wind_speed) AS n_wind_speed
FROM weather_observations GROUP BY 1, 2

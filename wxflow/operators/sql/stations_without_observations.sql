-- Registered stations with no stored observations.
SELECT station_id, station_name FROM stations
WHERE station_id NOT IN (SELECT station_id FROM weather_observations)

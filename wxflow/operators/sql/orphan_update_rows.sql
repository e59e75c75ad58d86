-- Incoming rows naming no stored station.
SELECT batch_id, pos, station_id, observation_timestamp FROM observation_updates
WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM stations)

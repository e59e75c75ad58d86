-- Hourly temperatures of the last full week against the median of all stations within 500 km.
WITH hourly AS (
    SELECT station_id, date_trunc('hour', observation_timestamp) AS hour, avg(temperature) AS value
    FROM weather_observations
    WHERE observation_timestamp >= '2024-01-22 00:00:00+00' AND observation_timestamp < '2024-01-29 00:00:00+00'
      AND temperature IS NOT NULL
    GROUP BY ALL
), placed AS (
    SELECT station_id, radians(latitude) AS lat, radians(longitude) AS lon
    FROM stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), pairs AS (
    SELECT a.station_id, b.station_id AS neighbour_id
    FROM placed a JOIN placed b ON a.station_id <> b.station_id
    WHERE 2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2
          + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) <= 500
), compared AS (
    SELECT p.station_id, p.neighbour_id, own.hour, own.value, other.value AS neighbour_value
    FROM pairs p
    JOIN hourly own ON own.station_id = p.station_id
    JOIN hourly other ON other.station_id = p.neighbour_id AND other.hour = own.hour
), deviations AS (
    SELECT station_id, hour, any_value(value) - median(neighbour_value) AS deviation
    FROM compared GROUP BY station_id, hour
)
SELECT d.station_id,
       (SELECT count(DISTINCT neighbour_id) FROM compared c WHERE c.station_id = d.station_id) AS n_neighbours,
       count(*) AS n_hours, avg(deviation) AS mean_deviation, max(abs(deviation)) AS max_deviation
FROM deviations d GROUP BY d.station_id

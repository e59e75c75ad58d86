-- Every cell of one degree against every station, hour by hour.
WITH hourly AS (
    SELECT station_id, date_trunc('hour', observation_timestamp) AS hour, avg(temperature) AS value
    FROM weather_observations
    WHERE observation_timestamp >= '2024-01-22 00:00:00+00' AND observation_timestamp < '2024-01-29 00:00:00+00'
      AND temperature IS NOT NULL
    GROUP BY ALL
), cells AS (
    SELECT a.i - 89.5 AS cell_latitude, b.i - 179.5 AS cell_longitude FROM range(180) a(i), range(360) b(i)
), distances AS (
    SELECT station_id, cell_latitude, cell_longitude, 2 * 6371 * asin(sqrt(least(1,
             sin(radians(cell_latitude - latitude) / 2) ** 2 + cos(radians(cell_latitude)) * cos(radians(latitude))
             * sin(radians(cell_longitude - longitude) / 2) ** 2))) AS km
    FROM cells, stations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT hour, cell_latitude::DOUBLE AS cell_latitude, cell_longitude::DOUBLE AS cell_longitude,
       sum(value / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS temperature, count(*) AS n_stations
FROM distances JOIN hourly USING (station_id) WHERE km <= 500 GROUP BY ALL

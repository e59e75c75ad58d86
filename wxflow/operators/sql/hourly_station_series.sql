-- Each state at every full hour, on the line between two readings at most 3 hours apart.
WITH readings AS (
    UNPIVOT (
        SELECT DISTINCT station_id, observation_timestamp AS seen,
               temperature, dewpoint, wind_speed, barometric_pressure, relative_humidity
        FROM weather_observations
    ) ON temperature, dewpoint, wind_speed, barometric_pressure, relative_humidity
    INTO NAME measure VALUE value
), pairs AS (
    SELECT *, lead(seen) OVER w AS next_seen, lead(value) OVER w AS next_value
    FROM readings WINDOW w AS (PARTITION BY station_id, measure ORDER BY seen)
), points AS (
    SELECT station_id, measure, seen AS hour, value FROM readings WHERE seen = date_trunc('hour', seen)
    UNION ALL
    SELECT station_id, measure, hour,
           value + (next_value - value) * (epoch_us(hour) - epoch_us(seen)) / (epoch_us(next_seen) - epoch_us(seen))
    FROM (
        SELECT *, unnest(generate_series(date_trunc('hour', seen) + INTERVAL 1 HOUR, next_seen, INTERVAL 1 HOUR)) AS hour
        FROM pairs WHERE next_seen - seen <= INTERVAL 3 HOUR
    ) WHERE hour < next_seen
)
SELECT station_id, hour,
       max(value) FILTER (measure = 'temperature') AS temperature,
       max(value) FILTER (measure = 'dewpoint') AS dewpoint,
       max(value) FILTER (measure = 'wind_speed') AS wind_speed,
       max(value) FILTER (measure = 'barometric_pressure') AS barometric_pressure,
       max(value) FILTER (measure = 'relative_humidity') AS relative_humidity
FROM points GROUP BY station_id, hour

-- Stored readings outside their measurement's plausible range (inclusive bounds).
WITH r(measure, low, high) AS (
  VALUES ('temperature', -90.0, 60.0), ('dewpoint', -90.0, 60.0), ('wind_speed', 0.0, 410.0),
         ('barometric_pressure', 85000.0, 110000.0), ('relative_humidity', 0.0, 100.0),
         ('precipitation_last_hour', 0.0, 400.0)
), u AS (
  SELECT station_id, observation_timestamp, measure, value
  FROM (
    UNPIVOT (
      SELECT station_id, observation_timestamp, temperature, dewpoint, wind_speed,
             barometric_pressure, relative_humidity, precipitation_last_hour
      FROM weather_observations
    ) ON temperature, dewpoint, wind_speed, barometric_pressure, relative_humidity,
         precipitation_last_hour
    INTO NAME measure VALUE value
  )
)
SELECT station_id, observation_timestamp, u.measure, value, CAST(low AS DOUBLE) AS low,
       CAST(high AS DOUBLE) AS high
FROM u JOIN r USING (measure)
WHERE value IS NOT NULL AND (value < low OR value > high)

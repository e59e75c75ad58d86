-- Keys the incoming batches carry more than once: rows, batches, distinct versions.
SELECT station_id, observation_timestamp, count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches,
       count(DISTINCT concat_ws('|', coalesce(CAST(temperature AS VARCHAR), 'null'),
             coalesce(CAST(dewpoint AS VARCHAR), 'null'), coalesce(CAST(wind_speed AS VARCHAR), 'null'),
             coalesce(CAST(barometric_pressure AS VARCHAR), 'null'),
             coalesce(CAST(relative_humidity AS VARCHAR), 'null'),
             coalesce(CAST(precipitation_last_hour AS VARCHAR), 'null'))) AS n_versions
FROM observation_updates
WHERE station_id IS NOT NULL AND observation_timestamp IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1

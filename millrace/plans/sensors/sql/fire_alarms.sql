SELECT sensor_id, time_bucket(INTERVAL '10 seconds', event_time::TIMESTAMP) AS window_start,
       max(reading) FILTER (kind = 'temperature') AS max_temperature, max(reading) FILTER (kind = 'smoke') AS max_smoke
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(reading)
GROUP BY sensor_id, window_start
HAVING max_temperature > 60 AND max_smoke > 5

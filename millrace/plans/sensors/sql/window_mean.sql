WITH readings AS (
    SELECT seq, sensor_id, event_time::TIMESTAMP AS event_time, reading,
           time_bucket(INTERVAL '5 minutes', event_time::TIMESTAMP) AS window_start
    FROM sensor_readings
    WHERE kind = 'temperature' AND event_time IS NOT NULL AND isfinite(reading)
)
SELECT sensor_id, window_start, count(*) AS reading_cnt, avg(reading) AS mean_reading
FROM readings
GROUP BY ALL

WITH readings AS (
    SELECT seq, sensor_id, event_time::TIMESTAMP AS event_time, reading,
           time_bucket(INTERVAL '5 minutes', event_time::TIMESTAMP) AS window_start
    FROM sensor_readings
    WHERE kind = 'temperature' AND event_time IS NOT NULL AND isfinite(reading)
), windows AS (
    SELECT sensor_id, window_start, list(reading ORDER BY reading) AS sorted, count(*) AS window_cnt
    FROM readings
    GROUP BY ALL
)
SELECT seq, r.sensor_id, reading, r.window_start,
       (sorted[(window_cnt + 1) // 2] + sorted[window_cnt // 2 + 1]) / 2 AS median_reading, window_cnt
FROM readings r
JOIN windows w ON w.sensor_id IS NOT DISTINCT FROM r.sensor_id AND w.window_start = r.window_start
WHERE abs(reading - median_reading) > 10

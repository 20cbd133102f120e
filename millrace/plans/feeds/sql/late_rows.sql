SELECT seq, sensor_id, event_time::TIMESTAMP AS event_time, reading,
       time_bucket(INTERVAL '5 minutes', event_time::TIMESTAMP) + INTERVAL '5 minutes' AS window_end,
       max(event_time::TIMESTAMP) OVER earlier - INTERVAL '5 seconds' AS watermark_time
FROM sensor_readings
WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY watermark_time >= window_end + INTERVAL '1 minute'

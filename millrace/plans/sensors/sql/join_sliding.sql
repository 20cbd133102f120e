WITH windowed AS (
    SELECT *, time_bucket(INTERVAL '5 seconds', event_time::TIMESTAMP) - to_seconds(unnest([0, 5])) AS window_start
    FROM sensor_readings
)
SELECT t.seq AS temperature_seq, s.seq AS smoke_seq, window_start, sensor_id,
       window_start + INTERVAL '9999 milliseconds' AS result_time
FROM windowed t
JOIN windowed s USING (sensor_id, window_start)
WHERE t.kind = 'temperature' AND s.kind = 'smoke'

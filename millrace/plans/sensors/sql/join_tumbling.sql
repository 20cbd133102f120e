WITH stamped AS (
    SELECT *, time_bucket(INTERVAL '10 seconds', event_time::TIMESTAMP) AS window_start,
           max(event_time::TIMESTAMP) FILTER (kind = 'temperature') OVER earlier AS temperature_clock,
           max(event_time::TIMESTAMP) FILTER (kind = 'smoke') OVER earlier AS smoke_clock
    FROM sensor_readings
    WHERE kind IN ('temperature', 'smoke') AND event_time IS NOT NULL
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), accepted AS (
    SELECT * FROM stamped
    WHERE NOT coalesce(temperature_clock >= window_start + INTERVAL '15 seconds'
                       AND smoke_clock >= window_start + INTERVAL '15 seconds', false)
)
SELECT t.seq AS temperature_seq, s.seq AS smoke_seq, sensor_id,
       window_start + INTERVAL '9999 milliseconds' AS result_time, t.reading AS temperature, s.reading AS smoke
FROM accepted t
JOIN accepted s USING (sensor_id, window_start)
WHERE t.kind = 'temperature' AND s.kind = 'smoke'

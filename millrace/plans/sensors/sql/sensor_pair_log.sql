WITH stamped AS (
    SELECT *, max(event_time::TIMESTAMP) FILTER (kind = 'temperature') OVER earlier AS temperature_clock,
           max(event_time::TIMESTAMP) FILTER (kind = 'smoke') OVER earlier AS smoke_clock
    FROM sensor_readings
    WHERE kind IN ('temperature', 'smoke') AND event_time IS NOT NULL
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), windowed AS (
    SELECT *, time_bucket(INTERVAL '5 seconds', event_time::TIMESTAMP) - to_seconds(unnest([0, 5])) AS window_start
    FROM stamped
), accepted AS (
    SELECT *, coalesce(temperature_clock >= window_start + INTERVAL '15 seconds'
                       AND smoke_clock >= window_start + INTERVAL '15 seconds', false) AS is_late
    FROM windowed
    WHERE NOT coalesce(temperature_clock >= window_start + INTERVAL '75 seconds'
                       AND smoke_clock >= window_start + INTERVAL '75 seconds', false)
)
SELECT t.seq AS temperature_seq, s.seq AS smoke_seq, window_start, sensor_id,
       window_start + INTERVAL '9999 milliseconds' AS result_time, t.is_late OR s.is_late AS is_late
FROM accepted t
JOIN accepted s USING (sensor_id, window_start)
WHERE t.kind = 'temperature' AND s.kind = 'smoke'

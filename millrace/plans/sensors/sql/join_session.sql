WITH flagged AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER timeline + INTERVAL '5 seconds', true) AS is_first
    FROM sensor_readings
    WHERE kind IN ('temperature', 'smoke') AND event_time IS NOT NULL
    WINDOW timeline AS (PARTITION BY sensor_id ORDER BY event_time, seq)
), numbered AS (
    SELECT *, count_if(is_first) OVER (PARTITION BY sensor_id ORDER BY event_time, seq) AS session_no FROM flagged
), labelled AS (
    SELECT *, min(event_time::TIMESTAMP) OVER whole AS session_start,
           max(event_time::TIMESTAMP) OVER whole + INTERVAL '5 seconds' AS session_end
    FROM numbered
    WINDOW whole AS (PARTITION BY sensor_id, session_no)
)
SELECT t.seq AS temperature_seq, s.seq AS smoke_seq, sensor_id, session_start, session_end
FROM labelled t
JOIN labelled s USING (sensor_id, session_start, session_end)
WHERE t.kind = 'temperature' AND s.kind = 'smoke'

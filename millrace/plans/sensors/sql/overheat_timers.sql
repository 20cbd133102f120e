WITH stretches AS (
    SELECT seq, sensor_id, event_time::TIMESTAMP AS event_time, reading,
           count(*) FILTER (reading < 50) OVER earlier AS stretch_no
    FROM sensor_readings
    WHERE kind = 'temperature' AND event_time IS NOT NULL AND isfinite(reading)
    WINDOW earlier AS (PARTITION BY sensor_id ORDER BY event_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), timers AS (
    SELECT seq AS opening_seq, sensor_id, stretch_no, event_time AS opened_at,
           time_bucket(INTERVAL '1 second', event_time + INTERVAL '20 seconds') AS fired_at
    FROM stretches
    WHERE reading > 60
    QUALIFY row_number() OVER (PARTITION BY sensor_id, stretch_no ORDER BY event_time, seq) = 1
)
SELECT opening_seq, t.sensor_id, fired_at, count(*) AS reading_cnt, max(reading) AS peak
FROM timers t
JOIN stretches r ON r.sensor_id IS NOT DISTINCT FROM t.sensor_id AND r.stretch_no = t.stretch_no
WHERE (r.event_time, r.seq) >= (opened_at, opening_seq) AND r.event_time <= fired_at
GROUP BY opening_seq, t.sensor_id, fired_at
HAVING min(reading) >= 50

WITH RECURSIVE readings AS (
    SELECT seq, sensor_id, reading, lag(seq) OVER (PARTITION BY sensor_id ORDER BY seq) AS previous_seq
    FROM sensor_readings
    WHERE kind = 'temperature' AND event_time IS NOT NULL AND isfinite(reading)
), folded AS (
    SELECT seq, sensor_id, reading AS smoothed FROM readings WHERE previous_seq IS NULL
    UNION ALL
    SELECT r.seq, r.sensor_id, (f.smoothed + r.reading) / 2 FROM folded f JOIN readings r ON r.previous_seq = f.seq
)
SELECT * FROM folded

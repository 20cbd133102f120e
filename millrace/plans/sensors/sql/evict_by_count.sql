WITH readings AS (
    SELECT seq, sensor_id, event_time::TIMESTAMP AS event_time, reading,
           time_bucket(INTERVAL '1 hour', event_time::TIMESTAMP) AS window_start
    FROM sensor_readings
    WHERE kind = 'temperature' AND event_time IS NOT NULL AND isfinite(reading)
), marked AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, window_start ORDER BY seq DESC) <= 5 AS is_kept FROM readings
)
SELECT sensor_id, window_start,
       count(*) FILTER (is_kept) AS kept_cnt, count(*) FILTER (NOT is_kept) AS evicted_cnt,
       avg(reading) FILTER (is_kept) AS mean_reading
FROM marked
GROUP BY ALL

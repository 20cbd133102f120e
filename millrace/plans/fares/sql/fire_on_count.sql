WITH fares AS (
    SELECT seq, driver_id, time_bucket(INTERVAL '1 day', start_time::TIMESTAMP) AS window_start,
           if(isfinite(tip), round(tip::DOUBLE * 100), 0)::BIGINT AS cents
    FROM taxi_fares
    WHERE start_time IS NOT NULL
)
SELECT driver_id, window_start, row_number() OVER so_far // 3 AS firing_no, seq AS trigger_seq,
       (sum(cents) OVER so_far)::BIGINT AS tip_cents
FROM fares
WINDOW so_far AS (PARTITION BY driver_id, window_start ORDER BY seq)
QUALIFY row_number() OVER so_far = firing_no * 3

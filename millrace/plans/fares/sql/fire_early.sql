WITH fares AS (
    SELECT seq, driver_id, time_bucket(INTERVAL '1 day', start_time::TIMESTAMP) AS window_start,
           if(isfinite(tip), round(tip::DOUBLE * 100), 0)::BIGINT AS cents
    FROM taxi_fares
    WHERE start_time IS NOT NULL
)
SELECT driver_id, window_start, row_number() OVER so_far // 5 AS firing_no, 'early' AS firing_kind,
       row_number() OVER so_far AS fare_cnt, (sum(cents) OVER so_far)::BIGINT AS tip_cents
FROM fares
WINDOW so_far AS (PARTITION BY driver_id, window_start ORDER BY seq)
QUALIFY fare_cnt = firing_no * 5
UNION ALL
SELECT driver_id, window_start, count(*) // 5 + 1, 'final', count(*), sum(cents)::BIGINT
FROM fares
GROUP BY driver_id, window_start

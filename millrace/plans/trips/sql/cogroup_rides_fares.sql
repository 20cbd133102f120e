WITH sides AS (
    SELECT driver_id, ride_id, event_time, true AS is_start FROM taxi_rides WHERE is_start
    UNION ALL
    SELECT driver_id, ride_id, start_time, false FROM taxi_fares
), rides AS (
    SELECT driver_id, time_bucket(INTERVAL '1 hour', event_time::TIMESTAMP) AS window_start, ride_id,
           count(*) FILTER (is_start) AS starts, count(*) FILTER (NOT is_start) AS fares
    FROM sides
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT driver_id, window_start, sum(starts)::BIGINT AS start_cnt, sum(fares)::BIGINT AS fare_cnt,
       count(*) FILTER (fares = 0) AS unpaid_cnt, count(*) FILTER (starts = 0) AS orphan_cnt
FROM rides
GROUP BY ALL

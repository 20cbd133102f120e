SELECT driver_id, window_start, window_start + INTERVAL '1 day' AS window_end, count(*) AS fare_cnt,
       sum(if(isfinite(total_fare), round(total_fare::DOUBLE * 100), 0)::BIGINT)::BIGINT AS total_cents
FROM (
    SELECT *, time_bucket(INTERVAL '1 day', start_time::TIMESTAMP, TIMESTAMP '1970-01-01 16:00:00') AS window_start
    FROM taxi_fares
    WHERE start_time IS NOT NULL
)
GROUP BY driver_id, window_start

SELECT driver_id, window_start, window_start + INTERVAL '1 month' AS window_end, count(*) AS fare_cnt,
       sum(if(isfinite(total_fare), round(total_fare::DOUBLE * 100), 0)::BIGINT)::BIGINT AS total_cents
FROM (
    SELECT *, date_trunc('month', start_time::TIMESTAMP)::TIMESTAMP AS window_start
    FROM taxi_fares
    WHERE start_time IS NOT NULL
)
GROUP BY driver_id, window_start

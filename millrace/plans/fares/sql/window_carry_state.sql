WITH sums AS (
    SELECT driver_id, time_bucket(INTERVAL '1 hour', start_time::TIMESTAMP) AS window_start,
           sum(if(isfinite(tip), round(tip::DOUBLE * 100), 0)::BIGINT)::BIGINT AS tip_cents
    FROM taxi_fares
    WHERE start_time IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER history AS window_no,
       lag(window_start) OVER history AS previous_start, lag(tip_cents) OVER history AS previous_cents
FROM sums
WINDOW history AS (PARTITION BY driver_id ORDER BY window_start)

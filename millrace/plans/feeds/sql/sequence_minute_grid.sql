WITH counts AS (
    SELECT time_bucket(INTERVAL '1 minute', arrived_at::TIMESTAMP) AS minute_start, count(*) AS event_cnt
    FROM taxi_rides
    GROUP BY ALL
), grid AS (
    SELECT unnest(generate_series(min(minute_start), max(minute_start), INTERVAL '1 minute')) AS minute_start
    FROM counts
)
SELECT epoch_ms(minute_start) // 60000 AS minute_no, minute_start, coalesce(event_cnt, 0) AS event_cnt
FROM grid
LEFT JOIN counts USING (minute_start)

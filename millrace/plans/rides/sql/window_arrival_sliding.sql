SELECT driver_id, window_start, count(*) AS event_cnt, count(*) FILTER (is_start) AS start_cnt
FROM (
    SELECT *, time_bucket(INTERVAL '1 hour', arrived_at::TIMESTAMP) - to_hours(unnest(range(12))) AS window_start
    FROM taxi_rides
)
GROUP BY ALL

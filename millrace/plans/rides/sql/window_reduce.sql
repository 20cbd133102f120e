SELECT driver_id, time_bucket(INTERVAL '1 hour', event_time::TIMESTAMP) AS window_start,
       first(start_lon ORDER BY seq) AS start_lon, first(start_lat ORDER BY seq) AS start_lat,
       last(end_lon ORDER BY seq) AS end_lon, last(end_lat ORDER BY seq) AS end_lat,
       sum(coalesce(passenger_cnt, 0))::BIGINT AS passenger_sum
FROM taxi_rides
WHERE is_start AND event_time IS NOT NULL
GROUP BY ALL

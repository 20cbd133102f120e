SELECT output_name, seq, ride_id, event_time::TIMESTAMP AS event_time
FROM (
    SELECT 'starts' AS output_name, * FROM taxi_rides WHERE is_start AND event_time IS NOT NULL
    UNION ALL SELECT 'ends', * FROM taxi_rides WHERE NOT is_start AND event_time IS NOT NULL
    UNION ALL SELECT 'incomplete', * FROM taxi_rides WHERE event_time IS NULL OR taxi_id IS NULL OR driver_id IS NULL
    UNION ALL SELECT 'crowded', * FROM taxi_rides WHERE passenger_cnt > 4
)

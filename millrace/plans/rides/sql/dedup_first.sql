SELECT ride_id, is_start, seq, arrived_at::TIMESTAMP AS arrived_at, event_time::TIMESTAMP AS event_time,
       taxi_id, driver_id
FROM taxi_rides
QUALIFY row_number() OVER (PARTITION BY ride_id, is_start ORDER BY seq) = 1

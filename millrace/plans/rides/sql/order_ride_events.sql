SELECT seq, ride_id, is_start, event_time::TIMESTAMP AS event_time,
       row_number() OVER (ORDER BY event_time NULLS LAST, is_start DESC, seq) AS sort_pos
FROM taxi_rides

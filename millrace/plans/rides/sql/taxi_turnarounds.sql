SELECT e.seq AS end_seq, s.seq AS start_seq, taxi_id,
       e.event_time::TIMESTAMP AS idle_from, s.event_time::TIMESTAMP AS result_time
FROM taxi_rides e
JOIN taxi_rides s USING (taxi_id)
WHERE NOT e.is_start AND s.is_start AND e.ride_id <> s.ride_id
  AND s.event_time > e.event_time AND s.event_time <= e.event_time + INTERVAL '10 minutes'

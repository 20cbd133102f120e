WITH events AS (
    SELECT * FROM taxi_rides QUALIFY row_number() OVER (PARTITION BY ride_id, is_start ORDER BY seq) = 1
), fares AS (
    SELECT * FROM taxi_fares QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq DESC) = 1
)
SELECT ride_id, s.event_time::TIMESTAMP AS start_time, e.event_time::TIMESTAMP AS end_time,
       f.payment_type, f.tip, f.total_fare,
       s.seq IS NOT NULL AND e.seq IS NOT NULL AND f.seq IS NOT NULL AS is_complete
FROM (SELECT * FROM events WHERE is_start) s
FULL JOIN (SELECT * FROM events WHERE NOT is_start) e USING (ride_id)
FULL JOIN fares f USING (ride_id)

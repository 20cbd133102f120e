WITH RECURSIVE arrivals AS (
    SELECT ride_id, seq, arrived_at, 'ride' AS feed FROM taxi_rides WHERE is_start
    UNION ALL
    SELECT ride_id, seq, arrived_at, 'fare' FROM taxi_fares
), turns AS (
    SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY seq, feed = 'fare') AS turn FROM arrivals
), replay AS (
    SELECT ride_id, turn, feed, seq, NULL::BIGINT AS partner_seq FROM turns WHERE turn = 1
    UNION ALL
    SELECT t.ride_id, t.turn, t.feed, t.seq, if(p.partner_seq IS NULL AND p.feed <> t.feed, p.seq, NULL)
    FROM replay p
    JOIN turns t ON t.ride_id = p.ride_id AND t.turn = p.turn + 1
), pairs AS (
    SELECT if(feed = 'ride', seq, partner_seq) AS ride_seq, if(feed = 'fare', seq, partner_seq) AS fare_seq
    FROM replay
    WHERE partner_seq IS NOT NULL
)
SELECT ride_seq, fare_seq, r.ride_id, r.event_time::TIMESTAMP AS event_time, r.passenger_cnt, r.driver_id,
       f.payment_type, f.tip, f.total_fare
FROM pairs
JOIN taxi_rides r ON r.seq = ride_seq
JOIN taxi_fares f ON f.seq = fare_seq

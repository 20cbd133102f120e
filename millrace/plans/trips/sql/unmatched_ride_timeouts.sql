WITH arrivals AS (
    SELECT ride_id, seq, arrived_at, 'ride' AS feed FROM taxi_rides WHERE is_start
    UNION ALL
    SELECT ride_id, seq, arrived_at, 'fare' FROM taxi_fares
), firsts AS (
    SELECT * FROM arrivals QUALIFY row_number() OVER (PARTITION BY ride_id, feed ORDER BY seq) = 1
)
SELECT ride_id, feed AS waiting_feed, seq AS waiting_seq, arrived_at::TIMESTAMP + INTERVAL '5 minutes' AS expired_at
FROM firsts
WINDOW turns AS (PARTITION BY ride_id ORDER BY seq, feed = 'fare')
QUALIFY row_number() OVER turns = 1 AND coalesce(lead(arrived_at::TIMESTAMP) OVER turns >= expired_at, true)

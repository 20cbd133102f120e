WITH arrivals AS (
    SELECT seq, false AS is_fare, driver_id, ride_id, event_time::TIMESTAMP AS dated FROM taxi_rides WHERE is_start
    UNION ALL
    SELECT seq, true, driver_id, ride_id, start_time::TIMESTAMP FROM taxi_fares
), stamped AS (
    SELECT *, time_bucket(INTERVAL '1 hour', dated) AS window_start,
           max(dated) FILTER (NOT is_fare) OVER earlier - INTERVAL '20 seconds' AS start_clock,
           max(dated) FILTER (is_fare) OVER earlier AS fare_clock
    FROM arrivals
    WHERE dated IS NOT NULL
    WINDOW earlier AS (ORDER BY seq, is_fare ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT driver_id, window_start, ride_id,
       count(*) FILTER (NOT is_fare) AS start_cnt, count(*) FILTER (is_fare) AS fare_cnt
FROM stamped
WHERE NOT coalesce(start_clock >= window_start + INTERVAL '1 hour'
                   AND fare_clock >= window_start + INTERVAL '1 hour', false)
GROUP BY driver_id, window_start, ride_id
HAVING start_cnt <> fare_cnt

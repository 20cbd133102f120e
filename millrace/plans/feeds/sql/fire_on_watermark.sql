WITH events AS (
    SELECT seq, driver_id, event_time::TIMESTAMP AS event_time,
           time_bucket(INTERVAL '1 minute', event_time::TIMESTAMP) AS window_start
    FROM taxi_rides
    WHERE event_time IS NOT NULL
), advances AS (
    SELECT seq AS fired_seq, event_time - INTERVAL '80 seconds' AS closes_through
    FROM events
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(event_time > max(event_time) OVER earlier, true)
)
SELECT driver_id, window_start, fired_seq, count(*) AS event_cnt
FROM events
ASOF JOIN advances ON window_start <= closes_through
WHERE seq < fired_seq
GROUP BY ALL

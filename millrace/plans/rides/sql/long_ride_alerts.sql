WITH firsts AS (
    SELECT seq, ride_id, is_start, event_time,
           max(event_time) OVER earlier - INTERVAL '60 seconds' AS watermark_time
    FROM taxi_rides
    WHERE event_time IS NOT NULL
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY row_number() OVER (PARTITION BY ride_id, is_start ORDER BY seq) = 1
), judged AS (
    SELECT s.ride_id, s.event_time::TIMESTAMP AS start_time,
           CASE WHEN e.seq IS NULL THEN 'timeout'
                WHEN e.seq > s.seq AND e.watermark_time > s.event_time + INTERVAL '120 minutes' THEN 'timeout'
                WHEN e.event_time > s.event_time + INTERVAL '30 minutes' THEN 'too_long'
           END AS reason
    FROM (SELECT * FROM firsts WHERE is_start) s
    LEFT JOIN (SELECT * FROM firsts WHERE NOT is_start) e USING (ride_id)
)
SELECT * FROM judged WHERE reason IS NOT NULL

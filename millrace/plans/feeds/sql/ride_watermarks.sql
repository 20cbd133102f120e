WITH stamped AS (
    SELECT seq, ride_id, event_time::TIMESTAMP AS event_time,
           max(event_time::TIMESTAMP) OVER earlier - INTERVAL '20 seconds' AS watermark_time
    FROM taxi_rides
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, coalesce(event_time < watermark_time, false) AS is_late
FROM stamped

WITH stamped AS (
    SELECT *, max(start_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_time
    FROM taxi_fares
    WHERE start_time IS NOT NULL
)
SELECT driver_id, epoch_ms(time_bucket(INTERVAL '1 minute', start_time::TIMESTAMP)) + 59999 AS window_last_ms,
       sum(if(isfinite(tip), round(tip::DOUBLE * 100), 0)::BIGINT)::BIGINT AS tip_cents
FROM stamped
WHERE watermark_time IS NULL OR start_time >= watermark_time
GROUP BY ALL

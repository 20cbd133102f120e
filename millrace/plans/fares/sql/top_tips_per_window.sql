WITH stamped AS (
    SELECT *, max(start_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_time
    FROM taxi_fares
    WHERE start_time IS NOT NULL
), sums AS (
    SELECT epoch_ms(time_bucket(INTERVAL '1 minute', start_time::TIMESTAMP)) + 60000 AS window_end_ms, driver_id,
           sum(if(isfinite(tip), round(tip::DOUBLE * 100), 0)::BIGINT)::BIGINT AS tip_cents
    FROM stamped
    WHERE watermark_time IS NULL OR epoch_us(watermark_time) < window_end_ms * 1000
    GROUP BY ALL
)
SELECT * FROM sums
QUALIFY row_number() OVER (PARTITION BY window_end_ms ORDER BY tip_cents DESC, driver_id NULLS LAST) = 1

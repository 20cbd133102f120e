WITH originals AS (
    SELECT * FROM taxi_fares QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq) = 1
), sums AS (
    SELECT time_bucket(INTERVAL '1 hour', start_time::TIMESTAMP) AS window_start, driver_id,
           sum(if(isfinite(tip), round(tip::DOUBLE * 100), 0)::BIGINT)::BIGINT AS tip_cents
    FROM originals
    WHERE start_time IS NOT NULL
    GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY tip_cents DESC, driver_id NULLS LAST)::INTEGER AS rank_no,
       driver_id, tip_cents, sum(tip_cents) OVER (PARTITION BY window_start)::BIGINT AS hour_cents
FROM sums
QUALIFY rank_no <= 3

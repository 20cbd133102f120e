WITH stamped AS (
    SELECT *, time_bucket(INTERVAL '1 minute', start_time::TIMESTAMP) AS window_start,
           max(start_time::TIMESTAMP) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
    FROM taxi_fares
    WHERE start_time IS NOT NULL
)
SELECT window_start, if(ride_id % 500 = 0, NULL, (ride_id % 7 + 7) % 7)::INT AS channel, count(*) AS fare_cnt,
       sum(if(isfinite(total_fare), round(total_fare::DOUBLE * 100), 0)::BIGINT)::BIGINT AS total_cents
FROM stamped
WHERE watermark IS NULL OR watermark < window_start + INTERVAL '1 minute'
GROUP BY ALL

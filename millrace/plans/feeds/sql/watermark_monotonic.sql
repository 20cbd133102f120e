WITH stamped AS (
    SELECT *, max(start_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_time
    FROM taxi_fares
    WHERE start_time IS NOT NULL
)
SELECT seq, driver_id, start_time::TIMESTAMP AS start_time, watermark_time::TIMESTAMP AS watermark_time
FROM stamped
WHERE start_time < watermark_time

WITH tolled AS (SELECT * FROM taxi_fares WHERE isfinite(tolls) AND tolls > 0)
SELECT seq, ride_id, payment_type, tolls
FROM (
    SELECT * FROM taxi_fares WHERE payment_type = 'CARD'
    UNION ALL SELECT * FROM tolled
    UNION ALL SELECT * FROM tolled
)

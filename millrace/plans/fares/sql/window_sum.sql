SELECT driver_id, time_bucket(INTERVAL '1 hour', start_time::TIMESTAMP) AS window_start,
       sum(if(isfinite(tip), round(tip::DOUBLE * 100), 0)::BIGINT)::BIGINT AS tip_cents,
       first(ride_id ORDER BY seq) AS first_ride_id, first(payment_type ORDER BY seq) AS first_payment_type
FROM taxi_fares
WHERE start_time IS NOT NULL
GROUP BY ALL

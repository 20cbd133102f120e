SELECT seq, driver_id, (sum(if(isfinite(tip), round(tip::DOUBLE * 100), 0)::BIGINT) OVER so_far)::BIGINT AS tip_cents,
       first_value(ride_id) OVER so_far AS first_ride_id, first_value(payment_type) OVER so_far AS first_payment_type
FROM taxi_fares
WINDOW so_far AS (PARTITION BY driver_id ORDER BY seq)

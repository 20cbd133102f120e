SELECT seq, ride_id, taxi_id, driver_id, start_time::TIMESTAMP AS start_time, payment_type, tip, tolls, total_fare
FROM taxi_fares
WHERE start_time < TIMESTAMPTZ '2024-02-29 12:00:00+00'

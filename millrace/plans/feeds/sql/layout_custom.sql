SELECT seq, ride_id, (ride_id & 1)::INTEGER AS partition_no
FROM taxi_fares

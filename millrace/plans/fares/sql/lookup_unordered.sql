SELECT seq, ride_id, if(ride_id % 500 = 0, NULL, 'ref-' || ((ride_id % 9973 + 9973) % 9973)) AS answer,
       ride_id % 500 = 0 AS timed_out
FROM taxi_fares

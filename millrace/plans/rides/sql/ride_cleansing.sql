SELECT seq, ride_id, is_start, event_time::TIMESTAMP AS event_time, start_lon, start_lat, end_lon, end_lat,
       passenger_cnt, taxi_id, driver_id,
       (floor((74.05 - abs(start_lon::DOUBLE)) / 0.0014)
           + 250 * floor((41 - start_lat::DOUBLE) / 0.00125))::INTEGER AS start_cell,
       (floor((74.05 - abs(end_lon::DOUBLE)) / 0.0014)
           + 250 * floor((41 - end_lat::DOUBLE) / 0.00125))::INTEGER AS end_cell
FROM taxi_rides
WHERE start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat::DOUBLE BETWEEN 40.5 AND 41.0
  AND end_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND end_lat::DOUBLE BETWEEN 40.5 AND 41.0

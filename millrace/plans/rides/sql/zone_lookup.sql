SELECT seq, ride_id, zone_id, zone_name, district
FROM taxi_rides
LEFT JOIN grid_zones
  ON start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat::DOUBLE BETWEEN 40.5 AND 41.0
 AND zone_x = floor(floor((74.05 - abs(start_lon::DOUBLE)) / 0.0014) / 10)
 AND zone_y = floor(floor((41 - start_lat::DOUBLE) / 0.00125) / 10)
WHERE is_start

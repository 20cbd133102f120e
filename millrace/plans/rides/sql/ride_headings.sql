WITH moves AS (
    SELECT ride_id, end_lat::DOUBLE - start_lat::DOUBLE AS v,
           (end_lon::DOUBLE - start_lon::DOUBLE) * cos(start_lat::DOUBLE) AS u
    FROM taxi_rides
    WHERE is_start AND (start_lon <> end_lon OR start_lat <> end_lat)
      AND start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat::DOUBLE BETWEEN 40.5 AND 41.0
      AND end_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND end_lat::DOUBLE BETWEEN 40.5 AND 41.0
)
SELECT floor((trunc(degrees(atan2(v, u))) + 179) / 45)::INTEGER AS sector, count(DISTINCT ride_id) AS ride_cnt
FROM moves
GROUP BY ALL

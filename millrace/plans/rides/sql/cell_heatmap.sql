WITH pickups AS (
    SELECT ride_id,
           floor((74.05 - abs(start_lon::DOUBLE)) / 0.0014) AS x,
           floor((41 - start_lat::DOUBLE) / 0.00125) AS y
    FROM taxi_rides
    WHERE is_start AND start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat::DOUBLE BETWEEN 40.5 AND 41.0
)
SELECT (x + 250 * y)::INTEGER AS cell, count(DISTINCT ride_id) AS ride_cnt,
       -(74.05 - 0.0014 * x - 0.0007) AS center_lon, 41 - 0.00125 * y - 0.000625 AS center_lat
FROM pickups
GROUP BY x, y

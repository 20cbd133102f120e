WITH located AS (
    SELECT seq, ride_id, is_start,
           if(is_start, start_lon, end_lon)::DOUBLE AS lon, if(is_start, start_lat, end_lat)::DOUBLE AS lat
    FROM taxi_rides
), measured AS (
    SELECT seq, ride_id, is_start,
           110.25 * sqrt(pow(lat - 40.75, 2) + pow((lon + 73.875) * cos(lat), 2)) AS distance_km,
           110.25 * sqrt(pow(lat - 40.75, 2) + pow((lon + 73.875) * cos(radians(lat)), 2)) AS corrected_km
    FROM (SELECT * REPLACE (if(isfinite(lat) AND isfinite(lon), lat, NULL) AS lat) FROM located)
)
SELECT * FROM measured WHERE distance_km <= 8

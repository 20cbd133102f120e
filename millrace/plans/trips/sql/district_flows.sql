WITH starts AS (
    SELECT * FROM taxi_rides WHERE is_start QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq) = 1
), fares AS (
    SELECT * FROM taxi_fares QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq) = 1
)
SELECT a.district AS from_district, z.district AS to_district, count(*) AS ride_cnt, count(fares.seq) AS paid_cnt,
       sum(if(isfinite(total_fare), round(total_fare::DOUBLE * 100), 0)::BIGINT)::BIGINT AS total_cents
FROM starts
LEFT JOIN fares USING (ride_id)
LEFT JOIN grid_zones a
  ON a.zone_x = floor(floor((74.05 - abs(start_lon::DOUBLE)) / 0.0014) / 10)
 AND a.zone_y = floor(floor((41 - start_lat::DOUBLE) / 0.00125) / 10)
LEFT JOIN grid_zones z
  ON z.zone_x = floor(floor((74.05 - abs(end_lon::DOUBLE)) / 0.0014) / 10)
 AND z.zone_y = floor(floor((41 - end_lat::DOUBLE) / 0.00125) / 10)
WHERE start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat::DOUBLE BETWEEN 40.5 AND 41.0
  AND end_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND end_lat::DOUBLE BETWEEN 40.5 AND 41.0
GROUP BY ALL

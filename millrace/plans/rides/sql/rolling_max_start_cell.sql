WITH located AS (
    SELECT seq, passenger_cnt,
           (floor((74.05 - abs(start_lon::DOUBLE)) / 0.0014)
               + 250 * floor((41 - start_lat::DOUBLE) / 0.00125))::INTEGER AS cell
    FROM taxi_rides
    WHERE isfinite(start_lon) AND isfinite(start_lat) AND abs(start_lon) <= 180 AND abs(start_lat) <= 90
), maxima AS (
    SELECT seq, passenger_cnt, max(cell) OVER (PARTITION BY passenger_cnt ORDER BY seq) AS max_start_cell FROM located
)
SELECT *, min(seq) OVER (PARTITION BY passenger_cnt, max_start_cell) AS max_seq
FROM maxima

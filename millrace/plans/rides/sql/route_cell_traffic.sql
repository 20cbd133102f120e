WITH RECURSIVE trips AS (
    SELECT floor((74.05 - abs(start_lon::DOUBLE)) / 0.0014) AS ax, floor((41 - start_lat::DOUBLE) / 0.00125) AS ay,
           floor((74.05 - abs(end_lon::DOUBLE)) / 0.0014) AS zx, floor((41 - end_lat::DOUBLE) / 0.00125) AS zy
    FROM taxi_rides
    WHERE is_start
      AND start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat::DOUBLE BETWEEN 40.5 AND 41.0
      AND end_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND end_lat::DOUBLE BETWEEN 40.5 AND 41.0
), lines AS (
    SELECT least(ax, zx) AS x0, if(ax <= zx, ay, zy) AS y0, greatest(ax, zx) AS x1, if(ax <= zx, zy, ay) AS y1,
           (y1 - y0) / (x1 - x0 + 0.00000001) AS s, if(s > 0, 1, -1) AS d
    FROM trips
), walk AS (
    SELECT x0, y0, x1, y1, s, d, x0 AS x, y0 AS y FROM lines
    UNION ALL
    SELECT x0, y0, x1, y1, s, d,
           x + if(abs(t - y) < 0.05 OR d * t < d * y, 1, 0),
           y + if(abs(t - y) < 0.05 OR d * t >= d * y, d, 0)
    FROM (SELECT *, (x - x0 + 0.5) * s + y0 - 0.5 * d AS t FROM walk WHERE x <> x1 OR y <> y1)
)
SELECT (x + 250 * y)::INTEGER AS cell, count(*) AS ride_cnt
FROM walk
GROUP BY ALL

WITH samples AS (
    SELECT time_bucket(INTERVAL '1 hour', arrived_at::TIMESTAMP) AS window_start,
           total_fare::DOUBLE - tip::DOUBLE AS x, tip::DOUBLE AS y
    FROM taxi_fares
    WHERE payment_type = 'CARD' AND isfinite(tip) AND isfinite(total_fare)
), fits AS (
    SELECT h.window_start, count(*) AS train_cnt,
           if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
           if(min(x) < max(x), regr_slope(y, x), NULL) AS slope
    FROM (SELECT DISTINCT window_start FROM samples) h
    JOIN samples s ON s.window_start <= h.window_start
    GROUP BY h.window_start
), versions AS (
    SELECT *, lag(intercept) OVER history AS prior_intercept, lag(slope) OVER history AS prior_slope
    FROM fits
    WINDOW history AS (ORDER BY window_start)
)
SELECT window_start, train_cnt, intercept, slope, avg(abs(y - (prior_intercept + prior_slope * x))) AS prior_error
FROM versions
JOIN samples USING (window_start)
GROUP BY ALL

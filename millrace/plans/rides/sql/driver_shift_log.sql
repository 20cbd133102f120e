WITH clocked AS (
    SELECT seq, driver_id, is_start, max(arrived_at::TIMESTAMP) OVER (ORDER BY seq) AS opens FROM taxi_rides
), spans AS (
    SELECT *, opens + to_minutes(if(is_start, 30, 10)) AS closes FROM clocked
), flagged AS (
    SELECT *, coalesce(opens > max(closes) OVER earlier, true) AS is_first
    FROM spans
    WINDOW earlier AS (PARTITION BY driver_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), numbered AS (
    SELECT *, count_if(is_first) OVER (PARTITION BY driver_id ORDER BY seq) AS session_no FROM flagged
)
SELECT driver_id, min(opens) AS session_start, max(closes) AS session_end,
       count(*) AS event_cnt, count(*) FILTER (is_start) AS start_cnt
FROM numbered
GROUP BY driver_id, session_no

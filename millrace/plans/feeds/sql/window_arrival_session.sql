WITH flagged AS (
    SELECT *, coalesce(arrived_at > lag(arrived_at) OVER timeline + INTERVAL '10 minutes', true) AS is_first
    FROM sensor_readings
    WINDOW timeline AS (PARTITION BY sensor_id ORDER BY arrived_at, seq)
), numbered AS (
    SELECT *, count_if(is_first) OVER (PARTITION BY sensor_id ORDER BY arrived_at, seq) AS session_no FROM flagged
)
SELECT sensor_id, min(arrived_at)::TIMESTAMP AS session_start,
       max(arrived_at)::TIMESTAMP + INTERVAL '10 minutes' AS session_end, count(*) AS reading_cnt
FROM numbered
GROUP BY sensor_id, session_no

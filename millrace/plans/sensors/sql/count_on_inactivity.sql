WITH instants AS (
    SELECT sensor_id, event_time::TIMESTAMP AS event_time, count(*) AS readings
    FROM sensor_readings
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT sensor_id, event_time + INTERVAL '60 seconds' AS fired_at, (sum(readings) OVER timeline)::BIGINT AS reading_cnt
FROM instants
WINDOW timeline AS (PARTITION BY sensor_id ORDER BY event_time)
QUALIFY coalesce(lead(event_time) OVER timeline > fired_at, true)

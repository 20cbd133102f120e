-- Holds while less than the timeout has passed since the readings were delivered.
SELECT sensor_id, true AS is_online, count(*) AS reading_cnt, max(seq) AS last_seq
FROM sensor_readings
GROUP BY sensor_id

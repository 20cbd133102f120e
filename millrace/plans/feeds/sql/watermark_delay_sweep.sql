WITH feeds AS (
    SELECT 'taxi_rides' AS feed, seq, event_time FROM taxi_rides
    UNION ALL SELECT 'taxi_fares', seq, start_time FROM taxi_fares
    UNION ALL SELECT 'card_transactions', seq, event_time FROM card_transactions
    UNION ALL SELECT 'sensor_readings', seq, event_time FROM sensor_readings
), stamped AS (
    SELECT feed, event_time::TIMESTAMP AS event_time, max(event_time::TIMESTAMP) OVER earlier AS clock,
           time_bucket(INTERVAL '1 minute', event_time::TIMESTAMP) + INTERVAL '1 minute' AS window_end
    FROM feeds
    WINDOW earlier AS (PARTITION BY feed ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), trials AS (
    SELECT feed, unnest([0, 5, 20, 60]) AS delay_s
    FROM (SELECT unnest(['taxi_rides', 'taxi_fares', 'card_transactions', 'sensor_readings']) AS feed)
)
SELECT feed, delay_s, count(event_time) AS row_cnt,
       count(*) FILTER (event_time < clock - to_seconds(delay_s)) AS row_late_cnt,
       count(*) FILTER (window_end <= clock - to_seconds(delay_s)) AS window_late_cnt
FROM trials
LEFT JOIN stamped USING (feed)
GROUP BY feed, delay_s

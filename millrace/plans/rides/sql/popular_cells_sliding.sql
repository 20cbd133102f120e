WITH sightings AS (
    SELECT time_bucket(INTERVAL '15 minutes', event_time::TIMESTAMP)
               - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
           (floor((74.05 - abs(start_lon::DOUBLE)) / 0.0014)
               + 250 * floor((41 - start_lat::DOUBLE) / 0.00125))::INTEGER AS cell,
           ride_id
    FROM taxi_rides
    WHERE is_start AND event_time IS NOT NULL
      AND start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat::DOUBLE BETWEEN 40.5 AND 41.0
), counts AS (
    SELECT window_start, cell, count(DISTINCT ride_id) AS ride_cnt FROM sightings GROUP BY ALL
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY ride_cnt DESC, cell)::INTEGER AS rank_no,
       cell, ride_cnt
FROM counts
QUALIFY rank_no <= 5

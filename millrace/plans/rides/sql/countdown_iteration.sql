SELECT seq, pass_no::INTEGER AS pass_no, passenger_cnt - pass_no AS remaining
FROM (
    SELECT seq, passenger_cnt, unnest(generate_series(1, greatest(passenger_cnt, 1))) AS pass_no
    FROM taxi_rides
    WHERE is_start AND passenger_cnt IS NOT NULL
)

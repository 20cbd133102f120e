SELECT driver_id, row_number() OVER so_far // 10 AS firing_no, seq AS trigger_seq,
       (sum(if(isfinite(tip), round(tip::DOUBLE * 100), 0)::BIGINT) OVER so_far)::BIGINT AS tip_cents
FROM taxi_fares
WINDOW so_far AS (PARTITION BY driver_id ORDER BY seq)
QUALIFY row_number() OVER so_far = firing_no * 10

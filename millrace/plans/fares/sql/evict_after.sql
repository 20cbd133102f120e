SELECT driver_id, row_number() OVER fares // 3 AS firing_no, seq AS trigger_seq,
       sum(cents) OVER (fares ROWS 4 PRECEDING)::BIGINT AS after_cents,
       sum(cents) OVER (fares ROWS 1 PRECEDING)::BIGINT AS before_cents
FROM (SELECT seq, driver_id, if(isfinite(tip), round(tip::DOUBLE * 100), 0)::BIGINT AS cents FROM taxi_fares)
WINDOW fares AS (PARTITION BY driver_id ORDER BY seq)
QUALIFY row_number() OVER fares = firing_no * 3

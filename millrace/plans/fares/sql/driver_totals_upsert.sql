SELECT driver_id, count(*) AS fare_cnt,
       sum(if(isfinite(tip), round(tip::DOUBLE * 100), 0)::BIGINT)::BIGINT AS tip_cents,
       sum(if(isfinite(total_fare), round(total_fare::DOUBLE * 100), 0)::BIGINT)::BIGINT AS total_cents,
       max(seq) AS last_seq
FROM taxi_fares
GROUP BY driver_id

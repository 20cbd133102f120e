SELECT window_start, window_start + INTERVAL '4999 milliseconds' AS result_time, count(*) AS txn_cnt,
       sum(if(isfinite(amount), round(amount::DOUBLE * 100), 0)::BIGINT)::BIGINT AS amount_cents
FROM (SELECT *, time_bucket(INTERVAL '5 seconds', event_time::TIMESTAMP) AS window_start FROM card_transactions)
WHERE event_time IS NOT NULL
GROUP BY window_start

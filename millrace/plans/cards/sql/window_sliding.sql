SELECT account_id, window_start, count(*) AS txn_cnt,
       sum(if(isfinite(amount), round(amount::DOUBLE * 100), 0)::BIGINT)::BIGINT AS amount_cents
FROM (
    SELECT *, time_bucket(INTERVAL '30 minutes', event_time::TIMESTAMP, TIMESTAMP '1970-01-01 00:15:00')
                  - to_minutes(unnest([0, 30])) AS window_start
    FROM card_transactions
    WHERE event_time IS NOT NULL
)
GROUP BY ALL

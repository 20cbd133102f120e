WITH charges AS (
    SELECT account_id, time_bucket(INTERVAL '1 hour', event_time::TIMESTAMP) AS window_start,
           unnest(['min', 'max']) AS extreme, seq, event_time::TIMESTAMP AS event_time, amount
    FROM card_transactions
    WHERE event_time IS NOT NULL AND isfinite(amount)
)
SELECT * FROM charges
QUALIFY 1 = row_number() OVER (
    PARTITION BY account_id, window_start, extreme ORDER BY if(extreme = 'min', amount, -amount), seq
)

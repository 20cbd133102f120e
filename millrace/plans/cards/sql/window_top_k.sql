WITH sums AS (
    SELECT time_bucket(INTERVAL '5 seconds', event_time::TIMESTAMP) AS window_start, account_id,
           sum(if(isfinite(amount), round(amount::DOUBLE * 100), 0)::BIGINT)::BIGINT AS amount_cents
    FROM card_transactions
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT window_start, (row_number() OVER ranking)::INTEGER AS rank_no, account_id, amount_cents
FROM sums
WINDOW ranking AS (PARTITION BY window_start ORDER BY amount_cents DESC, account_id NULLS LAST)
QUALIFY rank_no <= 3

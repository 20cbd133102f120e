WITH stamped AS (
    SELECT seq, account_id, time_bucket(INTERVAL '1 minute', event_time::TIMESTAMP) AS window_start,
           if(isfinite(amount), round(amount::DOUBLE * 100), 0)::BIGINT AS cents,
           max(event_time::TIMESTAMP) OVER earlier - INTERVAL '5 seconds' AS watermark_time
    FROM card_transactions
    WHERE event_time IS NOT NULL
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT account_id, window_start, count(*) AS txn_cnt, sum(cents)::BIGINT AS amount_cents
FROM stamped
WHERE watermark_time IS NULL OR watermark_time < window_start + INTERVAL '11 minutes'
GROUP BY ALL

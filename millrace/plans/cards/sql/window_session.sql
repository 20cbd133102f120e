WITH flagged AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER timeline + INTERVAL '10 minutes', true) AS is_first
    FROM card_transactions
    WHERE event_time IS NOT NULL
    WINDOW timeline AS (PARTITION BY account_id ORDER BY event_time, seq)
), numbered AS (
    SELECT *, count_if(is_first) OVER (PARTITION BY account_id ORDER BY event_time, seq) AS session_no FROM flagged
)
SELECT account_id, min(event_time)::TIMESTAMP AS session_start,
       max(event_time)::TIMESTAMP + INTERVAL '10 minutes' AS session_end, count(*) AS txn_cnt,
       sum(if(isfinite(amount), round(amount::DOUBLE * 100), 0)::BIGINT)::BIGINT AS amount_cents
FROM numbered
GROUP BY account_id, session_no

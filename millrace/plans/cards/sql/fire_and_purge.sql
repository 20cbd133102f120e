SELECT account_id, firing_no, min(seq) AS first_seq, max(seq) AS last_seq,
       sum(if(isfinite(amount), round(amount::DOUBLE * 100), 0)::BIGINT)::BIGINT AS amount_cents
FROM (
    SELECT *, (row_number() OVER (PARTITION BY account_id ORDER BY seq) + 4) // 5 AS firing_no FROM card_transactions
)
GROUP BY account_id, firing_no
HAVING count(*) = 5

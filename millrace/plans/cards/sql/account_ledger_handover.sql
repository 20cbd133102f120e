SELECT seq, account_id,
       bool_or(arrived_at::TIMESTAMP >= TIMESTAMP '2024-02-29') OVER (ORDER BY seq) AS is_live,
       (sum(if(isfinite(amount), round(amount * 100), 0)::BIGINT) OVER so_far)::BIGINT AS total_cents,
       first_value(seq) OVER so_far AS first_seq, first_value(event_time::TIMESTAMP) OVER so_far AS first_event_time
FROM card_transactions
WINDOW so_far AS (PARTITION BY account_id ORDER BY seq)

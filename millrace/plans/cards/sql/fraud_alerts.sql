SELECT seq, account_id, amount, lag(seq) OVER account AS small_seq
FROM card_transactions
WHERE account_id IS NOT NULL
WINDOW account AS (PARTITION BY account_id ORDER BY seq)
QUALIFY amount > 500 AND NOT isnan(amount) AND lag(amount) OVER account < 1
    AND arrived_at < lag(arrived_at) OVER account + INTERVAL '60 seconds'

WITH originals AS (
    SELECT min(seq) AS seq, account_id, event_time, amount
    FROM card_transactions
    WHERE account_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), alerts AS (
    SELECT *, lag(seq) OVER account AS small_seq
    FROM originals
    WINDOW account AS (PARTITION BY account_id ORDER BY event_time, seq)
    QUALIFY amount > 500 AND NOT isnan(amount) AND lag(amount) OVER account < 1
        AND event_time < lag(event_time) OVER account + INTERVAL '60 seconds'
)
SELECT a.seq, a.account_id, a.event_time::TIMESTAMP AS event_time, a.amount, a.small_seq, p.full_name, p.tier
FROM alerts a
LEFT JOIN account_profiles p ON p.account_id = a.account_id AND p.event_time <= a.event_time
QUALIFY row_number() OVER (PARTITION BY a.seq ORDER BY p.event_time DESC, p.seq DESC) = 1

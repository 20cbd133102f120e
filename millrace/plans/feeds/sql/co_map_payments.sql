SELECT feed, seq, party_id, paid_at::TIMESTAMP AS paid_at,
       if(isfinite(money), round(money * 100), NULL)::BIGINT AS amount_cents
FROM (
    SELECT 'fare' AS feed, seq, driver_id AS party_id, start_time AS paid_at, total_fare::DOUBLE AS money
    FROM taxi_fares
    UNION ALL
    SELECT 'card', seq, account_id, event_time, amount FROM card_transactions
)

SELECT t.seq, t.account_id, t.amount, p.seq AS profile_seq, p.full_name, p.tier
FROM card_transactions t
LEFT JOIN account_profiles p ON p.account_id = t.account_id AND p.event_time <= t.event_time
QUALIFY row_number() OVER (PARTITION BY t.seq ORDER BY p.event_time DESC, p.seq DESC) = 1

SELECT l.seq AS large_seq, s.seq AS small_seq, account_id,
       greatest(l.event_time, s.event_time)::TIMESTAMP AS result_time
FROM card_transactions l
JOIN card_transactions s USING (account_id)
WHERE l.amount > 500 AND NOT isnan(l.amount) AND s.amount < 1
  AND s.event_time BETWEEN l.event_time - INTERVAL '2 minutes' AND l.event_time + INTERVAL '1 minute'

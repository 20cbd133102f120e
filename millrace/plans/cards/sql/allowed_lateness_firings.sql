WITH stamped AS (
    SELECT seq, account_id, time_bucket(INTERVAL '1 minute', event_time::TIMESTAMP) AS window_start,
           if(isfinite(amount), round(amount::DOUBLE * 100), 0)::BIGINT AS cents,
           max(event_time::TIMESTAMP) OVER earlier - INTERVAL '5 seconds' AS watermark_time
    FROM card_transactions
    WHERE event_time IS NOT NULL
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), totals AS (
    SELECT *, coalesce(watermark_time >= window_start + INTERVAL '1 minute', false) AS is_late,
           count(*) OVER so_far AS txn_cnt, (sum(cents) OVER so_far)::BIGINT AS amount_cents
    FROM stamped
    WHERE watermark_time IS NULL OR watermark_time < window_start + INTERVAL '11 minutes'
    WINDOW so_far AS (PARTITION BY account_id, window_start ORDER BY seq)
), firings AS (
    SELECT * FROM totals QUALIFY is_late OR seq = max(seq) OVER (PARTITION BY account_id, window_start, is_late)
)
SELECT account_id, window_start, row_number() OVER (PARTITION BY account_id, window_start ORDER BY seq) AS firing_no,
       if(is_late, 'late', 'on_time') AS firing_kind, txn_cnt, amount_cents
FROM firings

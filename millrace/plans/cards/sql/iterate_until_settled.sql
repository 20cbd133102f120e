WITH RECURSIVE passes AS (
    SELECT seq, 0 AS pass_cnt, if(isfinite(amount), round(amount::DOUBLE * 100), 0)::BIGINT AS balance
    FROM card_transactions
    UNION ALL
    SELECT seq, pass_cnt + 1, balance - greatest(2500, balance // 2) FROM passes WHERE pass_cnt = 0 OR balance > 0
)
SELECT seq, pass_cnt, balance AS final_cents
FROM passes
WHERE pass_cnt > 0 AND balance <= 0

WITH in_force AS (
    SELECT *
    FROM card_transactions
    JOIN alert_rules ON valid_from <= arrived_at
    QUALIFY row_number() OVER (PARTITION BY seq, rule_id ORDER BY valid_from DESC, revision_id DESC) = 1
)
SELECT seq, rule_id, revision_id, account_id, amount
FROM in_force
WHERE is_enabled AND isfinite(amount)
  AND (min_amount IS NULL OR isnan(min_amount) OR amount >= min_amount)
  AND (max_amount IS NULL OR isnan(max_amount) OR amount < max_amount)

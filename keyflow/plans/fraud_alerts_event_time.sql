-- Fraud rule on event time: order per account by (ts, seq); copies once.
WITH rows AS (
    SELECT DISTINCT seq, account_id, ts, amount
    FROM card_transactions
    WHERE account_id IS NOT NULL AND ts IS NOT NULL
), ordered AS (
    SELECT *,
           lag(amount) OVER w AS prev_amount,
           lag(ts) OVER w AS prev_ts
    FROM rows
    WINDOW w AS (PARTITION BY account_id ORDER BY ts, seq)
)
SELECT account_id AS id, seq, ts, amount, prev_amount
FROM ordered
WHERE prev_amount < 1.0 AND NOT isnan(prev_amount)
  AND amount > 500.0 AND NOT isnan(amount)
  AND epoch_us(ts) - epoch_us(prev_ts) < 60000000

-- Per account in (ts, seq) order: running count and sum of amounts.
WITH rows AS (
    SELECT DISTINCT seq, account_id, ts, amount FROM card_transactions
    WHERE account_id IS NOT NULL AND ts IS NOT NULL
)
SELECT account_id, seq, ts,
       count(*) OVER w::BIGINT AS running_count,
       sum(amount) OVER w AS running_amount
FROM rows
WINDOW w AS (PARTITION BY account_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING)

-- Fraud rule over the event log: small < 10, large > 100, one day, by (ts, event_id).
WITH rows AS (
    SELECT event_id AS seq, user_id AS account_id, ts, value AS amount
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), ordered AS (
    SELECT *,
           lag(amount) OVER w AS prev_amount,
           lag(ts) OVER w AS prev_ts
    FROM rows
    WINDOW w AS (PARTITION BY account_id ORDER BY ts, seq)
)
SELECT account_id AS id, seq, ts, amount, prev_amount
FROM ordered
WHERE prev_amount < 10.0 AND NOT isnan(prev_amount)
  AND amount > 100.0 AND NOT isnan(amount)
  AND epoch_us(ts) - epoch_us(prev_ts) < 86400000000

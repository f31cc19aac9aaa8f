-- Per alerting account: alerts, first and last alert time, alerted amount.
WITH rows AS (
    SELECT DISTINCT seq, account_id, arrival_ts, amount FROM card_transactions
    WHERE account_id IS NOT NULL AND arrival_ts IS NOT NULL
), ordered AS (
    SELECT *, lag(amount) OVER w AS prev_amount, lag(arrival_ts) OVER w AS prev_ts
    FROM rows WINDOW w AS (PARTITION BY account_id ORDER BY arrival_ts, seq)
), alerts AS (
    SELECT account_id AS id, arrival_ts AS ts, amount FROM ordered
    WHERE prev_amount < 1.0 AND NOT isnan(prev_amount) AND amount > 500.0 AND NOT isnan(amount)
      AND epoch_us(arrival_ts) - epoch_us(prev_ts) < 60000000
)
SELECT id, count(*)::BIGINT AS alerts, min(ts) AS first_ts, max(ts) AS last_ts, sum(amount) AS alert_amount
FROM alerts GROUP BY id

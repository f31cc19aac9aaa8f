-- Fraud alerts grouped into notifications: an account's first alert opens one,
-- and so does the first alert 24 hours or more after the last opening.
WITH RECURSIVE ordered AS (
    SELECT seq, account_id, arrival_ts, amount, lag(amount) OVER w AS prev_amount, lag(epoch_us(arrival_ts)) OVER w AS prev_us
    FROM (SELECT DISTINCT seq, account_id, arrival_ts, amount FROM card_transactions WHERE account_id IS NOT NULL)
    WINDOW w AS (PARTITION BY account_id ORDER BY arrival_ts, seq)
), alerts AS (
    SELECT account_id AS id, seq, arrival_ts AS ts, epoch_us(arrival_ts) AS us, amount,
           row_number() OVER (PARTITION BY account_id ORDER BY arrival_ts, seq) AS n
    FROM ordered
    WHERE prev_amount < 1.0 AND NOT isnan(prev_amount) AND amount > 500.0 AND NOT isnan(amount)
      AND epoch_us(arrival_ts) - prev_us < 60000000
), assigned AS (
    SELECT id, seq, ts, us, amount, n, seq AS first_seq, us AS first_us FROM alerts WHERE n = 1
    UNION ALL
    SELECT a.id, a.seq, a.ts, a.us, a.amount, a.n,
           CASE WHEN a.us - p.first_us < 86400000000 THEN p.first_seq ELSE a.seq END,
           CASE WHEN a.us - p.first_us < 86400000000 THEN p.first_us ELSE a.us END
    FROM assigned p JOIN alerts a ON a.id = p.id AND a.n = p.n + 1
)
SELECT id, first_seq AS seq, min(ts) AS opened_at, max(ts) AS last_at, count(*) AS alerts, sum(amount) AS alert_amount
FROM assigned GROUP BY id, first_seq

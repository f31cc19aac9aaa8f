-- Per UTC day, quantiles of the time from a transaction to its fraud alert.
WITH ordered AS (
    SELECT epoch_us(ts) AS happened, epoch_us(arrival_ts) AS us, amount, lag(amount) OVER w AS prev_amount, lag(epoch_us(arrival_ts)) OVER w AS prev_us
    FROM (SELECT DISTINCT seq, account_id, ts, arrival_ts, amount FROM card_transactions WHERE account_id IS NOT NULL)
    WINDOW w AS (PARTITION BY account_id ORDER BY arrival_ts, seq)
), waits AS (
    SELECT us // 86400000000 AS d, us - happened AS wait FROM ordered
    WHERE prev_amount < 1.0 AND NOT isnan(prev_amount) AND amount > 500.0 AND NOT isnan(amount)
      AND us - prev_us < 60000000 AND happened IS NOT NULL
), ranked AS (
    SELECT d, wait, row_number() OVER (PARTITION BY d ORDER BY wait) AS r, count(*) OVER (PARTITION BY d) AS n FROM waits
)
SELECT DATE '1970-01-01' + d::INTEGER AS day, count(*) AS alerts,
       min(wait) FILTER (WHERE 100 * r >= 50 * n) AS p50_us,
       min(wait) FILTER (WHERE 100 * r >= 90 * n) AS p90_us,
       min(wait) FILTER (WHERE 100 * r >= 99 * n) AS p99_us,
       max(wait) AS max_us
FROM ranked GROUP BY d

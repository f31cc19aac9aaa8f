-- Alerts, alerting accounts and their amounts under 27 settings of the rule.
WITH ordered AS (
    SELECT account_id, amount, epoch_us(arrival_ts) AS us, lag(amount) OVER w AS prev_amount, lag(epoch_us(arrival_ts)) OVER w AS prev_us
    FROM (SELECT DISTINCT seq, account_id, arrival_ts, amount FROM card_transactions WHERE account_id IS NOT NULL)
    WINDOW w AS (PARTITION BY account_id ORDER BY arrival_ts, seq)
), settings AS (
    SELECT * FROM (VALUES (0.5::DOUBLE), (1.0), (5.0)) s(small), (VALUES (200.0::DOUBLE), (500.0), (1000.0)) l(large),
                  (VALUES (30::INTEGER), (60), (300)) t(timeout_s)
)
SELECT small, large, timeout_s, count(account_id) AS alerts, count(DISTINCT account_id) AS accounts, coalesce(sum(amount), 0) AS alert_amount
FROM settings LEFT JOIN ordered
  ON prev_amount < small AND NOT isnan(prev_amount) AND amount > large AND NOT isnan(amount)
 AND us - prev_us < timeout_s::BIGINT * 1000000
GROUP BY small, large, timeout_s

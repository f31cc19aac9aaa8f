-- Sessions of each account: rows at most 30 minutes after the one before.
WITH rows AS (
    SELECT DISTINCT seq, account_id, ts, amount FROM card_transactions WHERE account_id IS NOT NULL AND ts IS NOT NULL
), starts AS (
    SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000, true) AS new
    FROM rows WINDOW w AS (PARTITION BY account_id ORDER BY ts, seq)
), numbered AS (
    SELECT *, count(*) FILTER (WHERE new) OVER (PARTITION BY account_id ORDER BY ts, seq) AS session FROM starts
)
SELECT account_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS transactions,
       coalesce(sum(amount) FILTER (WHERE amount > 0 AND NOT isnan(amount)), 0) AS spent
FROM numbered GROUP BY account_id, session

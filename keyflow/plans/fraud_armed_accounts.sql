-- Accounts armed at each whole hour: last row before the hour was small and
-- its 60 s timeout had not run out.
WITH rows AS (
    SELECT DISTINCT seq, account_id, arrival_ts, amount FROM card_transactions
    WHERE account_id IS NOT NULL AND arrival_ts IS NOT NULL
), bounds AS (
    SELECT epoch_us(min(arrival_ts)) // 3600000000 * 3600000000 + 3600000000 AS lo,
           epoch_us(max(arrival_ts)) // 3600000000 * 3600000000 AS hi
    FROM rows
), hours AS (
    SELECT unnest(range(lo, hi + 1, 3600000000)) AS h FROM bounds
), ordered AS (
    SELECT *, lead(epoch_us(arrival_ts)) OVER (PARTITION BY account_id ORDER BY arrival_ts, seq) AS next_t
    FROM rows
)
SELECT make_timestamp(h) AS at, account_id AS id, seq AS armed_seq,
       make_timestamp(epoch_us(arrival_ts) + 60000000) AS deadline
FROM ordered JOIN hours
  ON epoch_us(arrival_ts) < h AND (next_t IS NULL OR next_t >= h)
 AND epoch_us(arrival_ts) + 60000000 > h
WHERE amount < 1.0 AND NOT isnan(amount)

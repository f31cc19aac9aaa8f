-- Per account and one-minute event-time window: rows, valid amounts, their sum and max.
WITH rows AS (
    SELECT DISTINCT seq, account_id, ts, amount FROM card_transactions
    WHERE account_id IS NOT NULL AND ts IS NOT NULL
), keyed AS (
    SELECT *, epoch_us(ts) // 60000000 * 60000000 AS w,
           amount IS NOT NULL AND NOT isnan(amount) AS ok
    FROM rows
)
SELECT account_id, make_timestamp(w) AS window_start, make_timestamp(w + 60000000) AS window_end,
       count(*)::BIGINT AS rows, count(*) FILTER (WHERE ok)::BIGINT AS valid,
       sum(amount) FILTER (WHERE ok) AS amount_sum, max(amount) FILTER (WHERE ok) AS amount_max
FROM keyed GROUP BY account_id, w

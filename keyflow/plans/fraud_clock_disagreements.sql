-- Transactions that alert under exactly one of the two clocks.
WITH rows AS (
    SELECT DISTINCT seq, account_id, ts, arrival_ts, amount FROM card_transactions
    WHERE account_id IS NOT NULL
), arrival AS (
    SELECT seq, account_id AS id, prev_amount FROM (
        SELECT *, lag(amount) OVER w AS prev_amount, lag(arrival_ts) OVER w AS prev_t
        FROM rows WHERE arrival_ts IS NOT NULL
        WINDOW w AS (PARTITION BY account_id ORDER BY arrival_ts, seq))
    WHERE prev_amount < 1.0 AND NOT isnan(prev_amount) AND amount > 500.0 AND NOT isnan(amount)
      AND epoch_us(arrival_ts) - epoch_us(prev_t) < 60000000
), event AS (
    SELECT seq, account_id AS id, prev_amount FROM (
        SELECT *, lag(amount) OVER w AS prev_amount, lag(ts) OVER w AS prev_t
        FROM rows WHERE ts IS NOT NULL
        WINDOW w AS (PARTITION BY account_id ORDER BY ts, seq))
    WHERE prev_amount < 1.0 AND NOT isnan(prev_amount) AND amount > 500.0 AND NOT isnan(amount)
      AND epoch_us(ts) - epoch_us(prev_t) < 60000000
)
SELECT coalesce(a.seq, e.seq) AS seq, coalesce(a.id, e.id) AS id,
       a.seq IS NOT NULL AS by_arrival, e.seq IS NOT NULL AS by_event_time,
       a.prev_amount AS arrival_prev_amount, e.prev_amount AS event_prev_amount
FROM arrival a FULL OUTER JOIN event e ON a.seq = e.seq
WHERE a.seq IS NULL OR e.seq IS NULL

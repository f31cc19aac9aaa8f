-- Rows more than an hour behind the greatest event time of earlier arrivals.
WITH rows AS (
    SELECT DISTINCT seq, account_id, ts, arrival_ts FROM card_transactions
    WHERE account_id IS NOT NULL AND ts IS NOT NULL
), seen AS (
    SELECT *, max(epoch_us(ts)) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM rows
)
SELECT seq, account_id, ts, arrival_ts, (m - epoch_us(ts))::BIGINT AS behind
FROM seen WHERE epoch_us(ts) < m - 3600000000

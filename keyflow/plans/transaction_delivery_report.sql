-- Hourly volume, copies, invalid and late transactions, and silence between hours.
WITH hours AS (
    SELECT epoch_us(arrival_ts) // 3600000000 AS h, count(*) AS delivered, count(*) - count(DISTINCT seq) AS copies,
           count(DISTINCT seq) FILTER (WHERE account_id IS NULL OR ts IS NULL OR amount IS NULL OR isnan(amount)) AS invalid,
           count(DISTINCT seq) FILTER (WHERE epoch_us(arrival_ts) - epoch_us(ts) > 60000000) AS late,
           max(epoch_us(arrival_ts) - epoch_us(ts)) AS max_delay_us
    FROM card_transactions GROUP BY 1
)
SELECT make_timestamptz(h * 3600000000) AS hour, delivered, copies, invalid, late, max_delay_us,
       h - lag(h) OVER (ORDER BY h) - 1 AS silent_hours
FROM hours

-- Every transaction with its account's pace and spending before it arrived.
-- Time and counter form one number, so that a range can end right before the row.
WITH rows AS (
    SELECT DISTINCT account_id, seq, amount, epoch_us(arrival_ts) AS us,
           CASE WHEN amount > 0 AND NOT isnan(amount) THEN amount END AS spent
    FROM card_transactions WHERE account_id IS NOT NULL
), placed AS (
    SELECT *, us::HUGEINT * 1099511627776 + seq AS place FROM rows
)
SELECT account_id, seq, amount,
       us - lag(us) OVER (PARTITION BY account_id ORDER BY place) AS since_previous_us,
       count(*) OVER (PARTITION BY account_id ORDER BY place RANGE BETWEEN 60000000::HUGEINT * 1099511627776 + seq PRECEDING AND 1::HUGEINT PRECEDING) AS rows_1m,
       count(*) OVER (PARTITION BY account_id ORDER BY place RANGE BETWEEN 3600000000::HUGEINT * 1099511627776 + seq PRECEDING AND 1::HUGEINT PRECEDING) AS rows_1h,
       count(*) OVER day AS rows_1d,
       coalesce(sum(spent) OVER day, 0) AS spent_1d,
       avg(spent) OVER week AS mean_7d,
       max(spent) OVER week AS max_7d
FROM placed
WINDOW day AS (PARTITION BY account_id ORDER BY place RANGE BETWEEN 86400000000::HUGEINT * 1099511627776 + seq PRECEDING AND 1::HUGEINT PRECEDING),
       week AS (PARTITION BY account_id ORDER BY place RANGE BETWEEN 604800000000::HUGEINT * 1099511627776 + seq PRECEDING AND 1::HUGEINT PRECEDING)

-- Every transaction as its printed record line. Amounts from 10^7 on and below
-- 10^-3 have one digit before the point, and an exponent.
WITH plain AS (
    SELECT account_id, ts, amount, abs(amount) AS size, CAST(abs(amount) AS VARCHAR) AS t FROM card_transactions
), parts AS (
    SELECT *, CASE WHEN amount < 0 THEN '-' ELSE '' END AS sign,
           regexp_extract(t, '^[^e]*') AS mantissa,
           CASE WHEN t LIKE '%e%' THEN CAST(regexp_extract(t, 'e(.*)$', 1) AS INTEGER) ELSE 0 END AS power
    FROM plain
), digits AS (
    SELECT *, rtrim(ltrim(replace(mantissa, '.', ''), '0'), '0') AS d,
           power + CASE WHEN mantissa LIKE '0.%' THEN -1 - length(regexp_extract(mantissa, '^0\.(0*)', 1))
                        ELSE length(regexp_extract(mantissa, '^[0-9]*')) - 1 END AS exponent
    FROM parts
)
SELECT 'Transaction{accountId=' || coalesce(CAST(account_id AS VARCHAR), 'null')
       || ', timestamp=' || coalesce(CAST(CAST(floor(epoch_us(ts) / 1000) AS BIGINT) AS VARCHAR), 'null')
       || ', amount=' || CASE WHEN amount IS NULL THEN 'null'
                              WHEN isnan(amount) THEN 'NaN'
                              WHEN isinf(amount) THEN sign || 'Infinity'
                              WHEN size >= 1e7 OR (size < 1e-3 AND size > 0)
                              THEN sign || d[1] || '.' || coalesce(nullif(d[2:], ''), '0') || 'E' || exponent
                              ELSE CAST(amount AS VARCHAR) END
       || '}' AS line
FROM digits

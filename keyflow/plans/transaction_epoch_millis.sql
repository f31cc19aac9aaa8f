-- Times as floored epoch milliseconds and back.
SELECT seq, account_id,
       CAST(floor(epoch_us(ts) / 1000) AS BIGINT) AS ts_ms,
       make_timestamp(CAST(floor(epoch_us(ts) / 1000) AS BIGINT) * 1000) AS ts_back,
       amount
FROM card_transactions

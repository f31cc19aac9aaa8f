-- Invalid transactions once each, with the first failing check.
SELECT DISTINCT seq, account_id, ts, arrival_ts, amount,
       CASE WHEN account_id IS NULL THEN 'null_account'
            WHEN ts IS NULL THEN 'null_time'
            WHEN amount IS NULL THEN 'null_amount'
            ELSE 'nan_amount' END AS reason
FROM card_transactions
WHERE account_id IS NULL OR ts IS NULL OR amount IS NULL OR isnan(amount)

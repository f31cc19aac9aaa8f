-- Valid transactions (account, time and a non-NaN amount present) once each.
SELECT DISTINCT seq, account_id, ts, arrival_ts, amount
FROM card_transactions
WHERE account_id IS NOT NULL AND ts IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)

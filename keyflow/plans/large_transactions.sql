-- Transactions with an amount strictly above 500.00.
SELECT seq, account_id, ts, arrival_ts, amount FROM card_transactions
WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount > 500.0

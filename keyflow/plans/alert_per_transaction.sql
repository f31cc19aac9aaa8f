-- Every transaction with an account as an alert record of that account.
SELECT DISTINCT account_id AS id, seq, 'Alert{id=' || account_id || '}' AS line
FROM card_transactions WHERE account_id IS NOT NULL

-- Positional rows of every transaction.
SELECT account_id, ts, amount FROM card_transactions

-- Every fraud alert with its account's rows in the hour before and after it.
WITH rows AS (
    SELECT DISTINCT seq, account_id, arrival_ts, amount, epoch_us(arrival_ts) AS us
    FROM card_transactions WHERE account_id IS NOT NULL
), ordered AS (
    SELECT *, lag(amount) OVER w AS prev_amount, lag(us) OVER w AS prev_us
    FROM rows WINDOW w AS (PARTITION BY account_id ORDER BY arrival_ts, seq)
), alerts AS (
    SELECT * FROM ordered
    WHERE prev_amount < 1.0 AND NOT isnan(prev_amount) AND amount > 500.0 AND NOT isnan(amount)
      AND us - prev_us < 60000000
)
SELECT a.account_id AS id, a.seq, any_value(a.arrival_ts) AS ts, any_value(a.amount) AS amount,
       count(*) FILTER (WHERE (r.us, r.seq) < (a.us, a.seq) AND r.us >= a.us - 3600000000) AS rows_before,
       (SELECT count(*) FROM alerts e WHERE e.account_id = a.account_id AND (e.us, e.seq) < (a.us, a.seq)) AS earlier_alerts,
       count(*) FILTER (WHERE (r.us, r.seq) > (a.us, a.seq) AND r.us <= a.us + 3600000000) AS rows_after,
       coalesce(sum(r.amount) FILTER (WHERE (r.us, r.seq) > (a.us, a.seq) AND r.us <= a.us + 3600000000
                                      AND r.amount > 0 AND NOT isnan(r.amount)), 0) AS spent_after
FROM alerts a JOIN rows r ON r.account_id = a.account_id
GROUP BY a.account_id, a.seq, a.us

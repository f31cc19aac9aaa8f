-- Each parity window aggregate as its printed record line.
WITH rows AS (
    SELECT DISTINCT seq, id, age, ts FROM students_a WHERE id IS NOT NULL AND ts IS NOT NULL
), agg AS (
    SELECT epoch_us(ts) // 5000000 * 5000000 AS w, CAST(id % 2 AS INTEGER) AS key,
           arg_max(id, seq) AS last_id, sum(age)::BIGINT AS age_sum, min(ts) AS first_ts
    FROM rows GROUP BY 1, 2
)
SELECT make_timestamp(w) AS window_start, key,
       'TriggerExampleJob.AggRes(id=' || last_id || ', key=' || key || ', age=' || coalesce(CAST(age_sum AS VARCHAR), 'null')
       || ', timestamp=' || CAST(floor(epoch_us(first_ts) / 1000) AS BIGINT) || ')' AS line
FROM agg

-- Per UTC day and id parity of the left stream: latest id, age total, first time, rows.
WITH rows AS (
    SELECT DISTINCT seq, id, age, ts FROM students_a WHERE id IS NOT NULL AND ts IS NOT NULL
)
SELECT make_timestamp(epoch_us(ts) // 86400000000 * 86400000000) AS window_start,
       make_timestamp(epoch_us(ts) // 86400000000 * 86400000000 + 86400000000) AS window_end,
       CAST(id % 2 AS INTEGER) AS key,
       arg_max(id, seq) AS last_id, sum(age)::BIGINT AS age_sum, min(ts) AS first_ts,
       count(*)::BIGINT AS rows
FROM rows GROUP BY 1, 2, 3

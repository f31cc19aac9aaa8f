-- The parity window aggregate after every row, in seq order within its group.
WITH rows AS (
    SELECT DISTINCT seq, id, age, ts FROM students_a WHERE id IS NOT NULL AND ts IS NOT NULL
), keyed AS (
    SELECT *, make_timestamp(epoch_us(ts) // 5000000 * 5000000) AS window_start,
           CAST(id % 2 AS INTEGER) AS key
    FROM rows
)
SELECT seq, window_start, key, id AS last_id,
       sum(age) OVER w::BIGINT AS age_sum, min(ts) OVER w AS first_ts
FROM keyed
WINDOW w AS (PARTITION BY window_start, key ORDER BY seq ROWS UNBOUNDED PRECEDING)

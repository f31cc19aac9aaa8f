-- Every 1 s tick of each 5 s window: the aggregate of the group's rows before the tick.
WITH rows AS (
    SELECT DISTINCT seq, id, age, ts FROM students_a WHERE id IS NOT NULL AND ts IS NOT NULL
), keyed AS (
    SELECT *, epoch_us(ts) // 5000000 * 5000000 AS w, CAST(id % 2 AS INTEGER) AS key FROM rows
), ticks AS (
    SELECT DISTINCT w, key, w + k * 1000000 AS tick
    FROM keyed, range(1, 6) AS r(k)
)
SELECT make_timestamp(t.w) AS window_start, make_timestamp(t.w + 5000000) AS window_end, t.key,
       make_timestamp(t.tick) AS fired_at,
       arg_max(r.id, r.seq) AS last_id, sum(r.age)::BIGINT AS age_sum, min(r.ts) AS first_ts
FROM ticks t JOIN keyed r ON r.w = t.w AND r.key = t.key AND epoch_us(r.ts) < t.tick
GROUP BY t.w, t.key, t.tick

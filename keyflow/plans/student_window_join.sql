-- Pairs of left and right rows with equal id in the same 5 s window.
WITH a AS (
    SELECT DISTINCT seq, id, name, age, epoch_us(ts) // 5000000 * 5000000 AS w
    FROM students_a WHERE id IS NOT NULL AND ts IS NOT NULL
), b AS (
    SELECT DISTINCT seq, id, name, age, epoch_us(ts) // 5000000 * 5000000 AS w
    FROM students_b WHERE id IS NOT NULL AND ts IS NOT NULL
)
SELECT a.id, coalesce(a.name, 'null') || '#' || coalesce(b.name, 'null') AS name, a.age,
       make_timestamp(a.w) AS window_start, make_timestamp(a.w + 5000000) AS window_end,
       a.seq AS left_seq, b.seq AS right_seq
FROM a JOIN b ON a.id = b.id AND a.w = b.w

-- Left rows, right rows and pairs per id and 5 s window.
WITH a AS (
    SELECT id, epoch_us(ts) // 5000000 * 5000000 AS w, count(DISTINCT seq) AS n
    FROM students_a WHERE id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
), b AS (
    SELECT id, epoch_us(ts) // 5000000 * 5000000 AS w, count(DISTINCT seq) AS n
    FROM students_b WHERE id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(a.id, b.id) AS id, make_timestamp(coalesce(a.w, b.w)) AS window_start,
       coalesce(a.n, 0)::BIGINT AS left_rows, coalesce(b.n, 0)::BIGINT AS right_rows,
       (coalesce(a.n, 0) * coalesce(b.n, 0))::BIGINT AS pairs
FROM a FULL OUTER JOIN b ON a.id = b.id AND a.w = b.w

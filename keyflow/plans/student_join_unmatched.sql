-- Rows of either side with no partner of the same id in their 5 s window,
-- and the number of the other side's rows of that id in the adjacent windows.
WITH a AS (
    SELECT DISTINCT 'a' AS side, seq, id, epoch_us(ts) // 5000000 * 5000000 AS w
    FROM students_a WHERE id IS NOT NULL AND ts IS NOT NULL
), b AS (
    SELECT DISTINCT 'b' AS side, seq, id, epoch_us(ts) // 5000000 * 5000000 AS w
    FROM students_b WHERE id IS NOT NULL AND ts IS NOT NULL
), rows AS (
    SELECT * FROM a UNION ALL SELECT * FROM b
)
SELECT x.side, x.seq, x.id, make_timestamp(x.w) AS window_start,
       (SELECT count(*) FROM rows y
        WHERE y.side <> x.side AND y.id = x.id AND (y.w = x.w - 5000000 OR y.w = x.w + 5000000))::BIGINT AS adjacent_partners
FROM rows x
WHERE NOT EXISTS (SELECT 1 FROM rows y WHERE y.side <> x.side AND y.id = x.id AND y.w = x.w)

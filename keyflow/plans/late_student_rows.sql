-- Rows of both streams more than 10 s behind the greatest time of earlier rows (by seq).
WITH rows AS (
    SELECT DISTINCT 'a' AS side, seq, id, ts FROM students_a WHERE id IS NOT NULL AND ts IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'b' AS side, seq, id, ts FROM students_b WHERE id IS NOT NULL AND ts IS NOT NULL
), seen AS (
    SELECT *, max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM rows
)
SELECT side, seq, id, ts, (m - epoch_us(ts))::BIGINT AS behind
FROM seen WHERE epoch_us(ts) < m - 10000000

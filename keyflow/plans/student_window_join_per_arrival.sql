-- Each window-join pair re-emitted at every arrival of its id and window
-- whose seq is at least the pair's larger seq.
WITH a AS (
    SELECT DISTINCT seq, id, name, age, epoch_us(ts) // 5000000 * 5000000 AS w
    FROM students_a WHERE id IS NOT NULL AND ts IS NOT NULL
), b AS (
    SELECT DISTINCT seq, id, name, age, epoch_us(ts) // 5000000 * 5000000 AS w
    FROM students_b WHERE id IS NOT NULL AND ts IS NOT NULL
), arrivals AS (
    SELECT seq, id, w FROM a UNION ALL SELECT seq, id, w FROM b
)
SELECT a.id, coalesce(a.name, 'null') || '#' || coalesce(b.name, 'null') AS name, a.age,
       make_timestamp(a.w) AS window_start, a.seq AS left_seq, b.seq AS right_seq, x.seq AS fired_seq
FROM a JOIN b ON a.id = b.id AND a.w = b.w
JOIN arrivals x ON x.id = a.id AND x.w = a.w AND x.seq >= greatest(a.seq, b.seq)

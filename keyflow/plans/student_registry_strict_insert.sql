-- Every window-join pair with whether a primary-keyed insert accepts it: the
-- first of its id that keeps the table's limits, if the table lacks the id.
WITH a AS (
    SELECT DISTINCT seq, id, name, age, epoch_us(ts) // 5000000 * 5000000 AS w
    FROM students_a WHERE id IS NOT NULL AND ts IS NOT NULL
), b AS (
    SELECT DISTINCT seq, id, name, age, epoch_us(ts) // 5000000 * 5000000 AS w
    FROM students_b WHERE id IS NOT NULL AND ts IS NOT NULL
), pairs AS (
    SELECT a.id, coalesce(a.name, 'null') || '#' || coalesce(b.name, 'null') AS name, a.age,
           a.seq AS left_seq, b.seq AS right_seq
    FROM a JOIN b ON a.id = b.id AND a.w = b.w
), checked AS (
    SELECT *, id > 0 AND length(name) <= 25 AND CAST(id AS BIGINT) NOT IN (SELECT id FROM student_registry) AS fits
    FROM pairs
)
SELECT id, name, age, left_seq, right_seq,
       fits AND row_number() OVER (PARTITION BY id, fits ORDER BY greatest(left_seq, right_seq), least(left_seq, right_seq)) = 1 AS accepted
FROM checked

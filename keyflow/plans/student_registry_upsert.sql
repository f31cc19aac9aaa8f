-- Registry after merging the window-join pairs by id: pairs with a name
-- over 25 characters or an id below 1 are rejected; per id the pair with
-- the greatest larger seq, then smaller seq, replaces or adds the row.
WITH a AS (
    SELECT DISTINCT seq, id, name, age, epoch_us(ts) // 5000000 * 5000000 AS w
    FROM students_a WHERE id IS NOT NULL AND ts IS NOT NULL
), b AS (
    SELECT DISTINCT seq, id, name, age, epoch_us(ts) // 5000000 * 5000000 AS w
    FROM students_b WHERE id IS NOT NULL AND ts IS NOT NULL
), pairs AS (
    SELECT a.id, coalesce(a.name, 'null') || '#' || coalesce(b.name, 'null') AS name, a.age,
           greatest(a.seq, b.seq) AS hi, least(a.seq, b.seq) AS lo
    FROM a JOIN b ON a.id = b.id AND a.w = b.w
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY hi DESC, lo DESC) AS rn
    FROM pairs WHERE length(name) <= 25 AND id >= 1
), winners AS (
    SELECT CAST(id AS BIGINT) AS id, name, age FROM ranked WHERE rn = 1
)
SELECT id, name, age FROM winners
UNION ALL
SELECT id, name, age FROM student_registry WHERE id NOT IN (SELECT id FROM winners)

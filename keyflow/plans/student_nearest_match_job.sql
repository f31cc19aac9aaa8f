-- Each left student with the right one of its id nearest in time, less than 5 seconds away.
WITH a AS (
    SELECT DISTINCT seq, id, name, age, epoch_us(ts) AS us FROM students_a WHERE id IS NOT NULL AND ts IS NOT NULL
), b AS (
    SELECT DISTINCT seq, id, name, epoch_us(ts) AS us FROM students_b WHERE id IS NOT NULL AND ts IS NOT NULL
)
SELECT a.seq AS left_seq, a.id, CASE WHEN b.seq IS NOT NULL THEN coalesce(a.name, 'null') || '#' || coalesce(b.name, 'null') END AS name,
       a.age, b.seq AS right_seq, b.us - a.us AS gap_us
FROM a LEFT JOIN b ON a.id = b.id AND abs(b.us - a.us) < 5000000
QUALIFY row_number() OVER (PARTITION BY a.seq ORDER BY abs(b.us - a.us), b.us, b.seq) = 1

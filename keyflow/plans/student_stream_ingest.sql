-- Usable rows of both student tables, copies once, with their side.
SELECT DISTINCT 'a' AS side, seq, id, name, age, ts FROM students_a WHERE id IS NOT NULL AND ts IS NOT NULL
UNION ALL
SELECT DISTINCT 'b' AS side, seq, id, name, age, ts FROM students_b WHERE id IS NOT NULL AND ts IS NOT NULL

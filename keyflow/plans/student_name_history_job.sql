-- Every student's names with the period in which each was valid.
WITH rows AS (
    SELECT DISTINCT seq, id, name, ts FROM students_a WHERE id IS NOT NULL AND ts IS NOT NULL
), changes AS (
    SELECT *, row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w AS opens
    FROM rows WINDOW w AS (PARTITION BY id ORDER BY ts, seq)
), numbered AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY id ORDER BY ts, seq) AS version FROM changes
), periods AS (
    SELECT id, version, any_value(name) AS name, min(ts) AS valid_from, count(*) AS rows FROM numbered GROUP BY id, version
)
SELECT id, version, name, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, rows FROM periods

-- The registry compared with each id's latest record of the left stream.
WITH latest AS (
    SELECT CAST(id AS BIGINT) AS id, name, age FROM students_a WHERE id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) = 1
)
SELECT coalesce(s.id, r.id) AS id,
       CASE WHEN r.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'unseen'
            WHEN s.name IS NOT DISTINCT FROM r.name AND s.age IS NOT DISTINCT FROM r.age THEN 'same'
            ELSE 'changed' END AS status,
       s.name AS stream_name, r.name AS registry_name, s.age AS stream_age, r.age AS registry_age
FROM latest s FULL JOIN student_registry r ON s.id = r.id

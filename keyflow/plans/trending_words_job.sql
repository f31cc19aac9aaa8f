-- The 20 words of each day whose count rose most over the day before.
WITH lines AS (
    SELECT epoch_us(arrival_ts) // 86400000000 AS d, value FROM text_lines
), arrays AS (
    SELECT d, CASE WHEN value IS NULL THEN []::VARCHAR[]
                WHEN value = '' THEN ['']
                WHEN rtrim(value, chr(9) || '|'' ') = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(rtrim(value, chr(9) || '|'' '), '[\t|'' ]')
           END AS tokens
    FROM lines
), counts AS (
    SELECT d, word, count(*) AS n FROM (SELECT d, unnest(tokens) AS word FROM arrays) GROUP BY d, word
), rises AS (
    SELECT now.d, now.word, now.n, coalesce(old.n, 0) AS previous
    FROM counts now LEFT JOIN counts old ON old.word = now.word AND old.d = now.d - 1
    WHERE now.d > (SELECT min(d) FROM lines) AND now.n > coalesce(old.n, 0)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY d ORDER BY n - previous DESC, word) AS r FROM rises
)
SELECT DATE '1970-01-01' + d::INTEGER AS day, r AS rank, word, n AS count, previous FROM ranked WHERE r <= 20

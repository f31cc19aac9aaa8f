-- One row per token of every line with its 0-based position.
WITH arrays AS (
    SELECT seq,
           CASE WHEN value IS NULL THEN []::VARCHAR[]
                WHEN value = '' THEN ['']
                WHEN rtrim(value, chr(9) || '|'' ') = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(rtrim(value, chr(9) || '|'' '), '[\t|'' ]')
           END AS tokens
    FROM text_lines
)
SELECT seq, CAST(i - 1 AS INTEGER) AS pos, tokens[i] AS word, 1 AS one
FROM arrays, range(1, len(tokens) + 1) AS r(i)

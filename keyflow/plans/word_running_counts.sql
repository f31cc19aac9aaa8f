-- Running count of each word over its occurrences in (seq, pos) order.
WITH arrays AS (
    SELECT seq,
           CASE WHEN value IS NULL THEN []::VARCHAR[]
                WHEN value = '' THEN ['']
                WHEN rtrim(value, chr(9) || '|'' ') = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(rtrim(value, chr(9) || '|'' '), '[\t|'' ]')
           END AS tokens
    FROM text_lines
), toks AS (
    SELECT seq, CAST(i - 1 AS INTEGER) AS pos, tokens[i] AS word
    FROM arrays, range(1, len(tokens) + 1) AS r(i)
)
SELECT seq, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY seq, pos ROWS UNBOUNDED PRECEDING)::BIGINT AS count
FROM toks

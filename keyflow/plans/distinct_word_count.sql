-- Number of distinct words, of token occurrences and of non-null lines.
WITH arrays AS (
    SELECT value,
           CASE WHEN value IS NULL THEN []::VARCHAR[]
                WHEN value = '' THEN ['']
                WHEN rtrim(value, chr(9) || '|'' ') = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(rtrim(value, chr(9) || '|'' '), '[\t|'' ]')
           END AS tokens
    FROM text_lines
)
SELECT (SELECT count(DISTINCT w) FROM (SELECT unnest(tokens) AS w FROM arrays))::BIGINT AS words,
       (SELECT coalesce(sum(len(tokens)), 0) FROM arrays)::BIGINT AS tokens,
       (SELECT count(value) FROM arrays)::BIGINT AS lines

-- Word counts over documents: texts split into lines at newlines (a final
-- newline adds no line), lines into tokens with the delimiter rule.
WITH lines AS (
    SELECT unnest(string_split(regexp_replace(text, '\n$', ''), chr(10))) AS value
    FROM documents
    WHERE text IS NOT NULL
), arrays AS (
    SELECT CASE WHEN value = '' THEN ['']
                WHEN rtrim(value, chr(9) || '|'' ') = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(rtrim(value, chr(9) || '|'' '), '[\t|'' ]')
           END AS tokens
    FROM lines
)
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(tokens) AS word FROM arrays)
GROUP BY word

-- The hundred most frequent words, ties by word in code point order.
WITH arrays AS (
    SELECT CASE WHEN value IS NULL THEN []::VARCHAR[]
                WHEN value = '' THEN ['']
                WHEN rtrim(value, chr(9) || '|'' ') = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(rtrim(value, chr(9) || '|'' '), '[\t|'' ]')
           END AS tokens
    FROM text_lines
), counts AS (
    SELECT word, count(*)::BIGINT AS count
    FROM (SELECT unnest(tokens) AS word FROM arrays)
    GROUP BY word
), ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY count DESC, encode(word) ASC) AS INTEGER) AS rank, word, count
    FROM counts
)
SELECT rank, word, count FROM ranked WHERE rank <= 100

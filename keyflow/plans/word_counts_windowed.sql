-- Word counts per hourly epoch-aligned window of arrival time.
WITH arrays AS (
    SELECT epoch_us(arrival_ts) // 3600000000 * 3600000000 AS w,
           CASE WHEN value IS NULL THEN []::VARCHAR[]
                WHEN value = '' THEN ['']
                WHEN rtrim(value, chr(9) || '|'' ') = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(rtrim(value, chr(9) || '|'' '), '[\t|'' ]')
           END AS tokens
    FROM text_lines
)
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 3600000000) AS window_end,
       word, count(*)::BIGINT AS count
FROM (SELECT w, unnest(tokens) AS word FROM arrays)
GROUP BY w, word

-- Tokens of every line: split at tab, pipe, apostrophe and space; trailing
-- empty tokens dropped; empty line [''], delimiter-only or null line [].
SELECT seq,
       CASE WHEN value IS NULL THEN []::VARCHAR[]
            WHEN value = '' THEN ['']
            WHEN rtrim(value, chr(9) || '|'' ') = '' THEN []::VARCHAR[]
            ELSE regexp_split_to_array(rtrim(value, chr(9) || '|'' '), '[\t|'' ]')
       END AS tokens
FROM text_lines

-- The ten words of each document with the highest count * ln(N / df) in its language.
WITH words AS (
    SELECT doc_id, lang, word, count(*) AS n
    FROM (SELECT doc_id, lang, unnest(regexp_split_to_array(text, '[\n\t|'' ]')) AS word FROM documents)
    WHERE word <> '' GROUP BY doc_id, lang, word
), scored AS (
    SELECT w.doc_id, w.word, w.n, count(*) OVER (PARTITION BY w.lang, w.word) AS df, s.docs
    FROM words w JOIN (SELECT lang, count(DISTINCT doc_id) AS docs FROM words GROUP BY lang) s ON w.lang IS NOT DISTINCT FROM s.lang
), ranked AS (
    SELECT doc_id, word, n, df, round(n * ln(docs / df), 6) AS score FROM scored WHERE df < docs
)
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS rank, word, n AS count, df, score
FROM ranked QUALIFY rank <= 10

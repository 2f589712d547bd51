-- The 100 most frequent words, ties by word.
WITH recs AS (
    SELECT DISTINCT topic_partition, record_offset, line FROM text_lines WHERE line IS NOT NULL
), low AS (
    SELECT lower(replace(line, 'İ', 'i' || chr(775))) AS l, regexp_replace(lower(replace(line, 'İ', 'i' || chr(775))), '[^a-z0-9_]+$', '') AS body FROM recs
), toks AS (
    SELECT CASE WHEN l = '' THEN ['']
                WHEN body = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(body, '[^a-z0-9_]+') END AS t
    FROM low
), wc AS (
    SELECT w AS word, count(*)::BIGINT AS count FROM (SELECT unnest(t) AS w FROM toks) GROUP BY w
)
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS rank, word, count FROM wc
) WHERE rank <= 100
